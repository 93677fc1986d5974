"""Structured Streaming jobs over the live vote dump."""
