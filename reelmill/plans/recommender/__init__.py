"""Jobs that train, evaluate and serve the recommender."""
