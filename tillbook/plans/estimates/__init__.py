"""Approximate queries based on sketches or samples."""
