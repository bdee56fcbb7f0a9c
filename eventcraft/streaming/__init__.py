"""Structured Streaming versions of the raw-to-bronze path and its running aggregates."""
