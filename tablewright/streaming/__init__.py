"""Structured Streaming versions of the datapoint jobs."""
