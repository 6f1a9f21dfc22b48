"""Queries that replay the feeds through a streaming job."""
