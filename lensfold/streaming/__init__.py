"""Incremental jobs on Structured Streaming: arrivals, unpacking, upserts."""
