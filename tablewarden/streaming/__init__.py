"""Structured Streaming twins of the batch audit, archive, state and quota jobs."""
