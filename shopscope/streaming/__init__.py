"""Structured Streaming versions of the load and parse jobs."""
