"""Model-fitting jobs: trends, markups, forecasts, clustering and classification."""
