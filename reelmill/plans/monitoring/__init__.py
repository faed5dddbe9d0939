"""Jobs that process the access log and the scraped time series."""
