"""Structured Streaming jobs that update ratings and clusterings with exactly-once semantics."""
