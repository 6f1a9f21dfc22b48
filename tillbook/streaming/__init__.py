"""Structured Streaming jobs.

Rows can arrive months late, so no job sets a watermark or drops late data. Results are
independent of arrival order, micro-batch boundaries and the number of restarts.
"""
