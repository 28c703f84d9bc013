"""Forecasting and estimation models, each trained on Spark using only data before a cutoff."""
