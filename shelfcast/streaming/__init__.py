"""Structured Streaming jobs: sales scoring, alert digests and review-decision upkeep."""
