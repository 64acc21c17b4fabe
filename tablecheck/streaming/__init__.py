"""Structured Streaming jobs over landing files and landing lines."""
