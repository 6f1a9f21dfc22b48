"""Queries that train a model on historical data and score later data."""
