"""Queries on feed data quality and records rejected during cleaning."""
