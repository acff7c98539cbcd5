"""Structured Streaming jobs that keep the stored tables and the scores current."""
