"""Structured Streaming jobs over the polling-day intake stream."""
