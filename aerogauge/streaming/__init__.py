"""Structured Streaming versions of the sink job and the four result jobs."""
