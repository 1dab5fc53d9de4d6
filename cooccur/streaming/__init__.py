"""Structured Streaming versions of the counting and reporting jobs."""
