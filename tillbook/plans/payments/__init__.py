"""Queries on payment health and receivables."""
