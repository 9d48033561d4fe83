"""Structured Streaming versions of the warehouse jobs."""
