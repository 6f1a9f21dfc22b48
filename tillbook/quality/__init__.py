"""Data quality: feed profiling, rejected rows and revenue reconciliation."""
