"""Queries on customer value and loyalty."""
