"""Structured Streaming jobs over the daily-count topic and the upload folder."""
