"""Jobs that validate, summarise, merge and split the ratings."""
