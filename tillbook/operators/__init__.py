"""Reusable DataFrame transformations: cleaning, enrichment and skew-resistant operators."""
