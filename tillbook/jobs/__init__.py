"""Batch jobs that write files or update tables. All are safe to rerun after an interruption."""
