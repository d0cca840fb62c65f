"""Structured Streaming jobs that keep staged orders and revenue current."""
