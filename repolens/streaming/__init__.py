"""Structured Streaming jobs over commit and location feeds."""
