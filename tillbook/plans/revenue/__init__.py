"""Queries on revenue and revenue trends."""
