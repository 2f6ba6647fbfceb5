"""Structured Streaming jobs over delivered report files."""
