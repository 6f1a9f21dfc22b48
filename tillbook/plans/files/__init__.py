"""Queries that read or write CSV files."""
