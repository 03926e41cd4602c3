"""Structured Streaming versions of the course aggregates."""
