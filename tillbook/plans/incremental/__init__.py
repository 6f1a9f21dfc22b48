"""Queries that incrementally update a stored table."""
