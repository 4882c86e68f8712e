"""Structured Streaming jobs over landing corpus lines and analysis requests."""
