"""Queries that publish reports and tables for downstream consumers."""
