"""Prediction models, each evaluated on holdout data and compared with a simple baseline."""
