"""Structured Streaming jobs that update stored tables incrementally as files land."""
