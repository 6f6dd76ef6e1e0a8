"""Structured Streaming jobs and the watermarked hourly counts."""
