"""Structured Streaming versions of the line cleaning and monthly statistics."""
