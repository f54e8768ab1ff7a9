"""Structured Streaming jobs over landed record files."""
