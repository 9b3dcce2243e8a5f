"""Structured Streaming jobs over the scoring-message topic."""
