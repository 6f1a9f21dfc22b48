"""Queries that clean the feeds and join them into the order fact table."""
