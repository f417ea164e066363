"""Structured Streaming versions of the incremental views."""
