"""Structured Streaming jobs: the daily sales report and shift pairing kept current."""
