"""Structured Streaming jobs that update tables incrementally as extracts land."""
