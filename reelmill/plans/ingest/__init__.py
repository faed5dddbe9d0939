"""Jobs that ingest archives and CSV files, and publish tables."""
