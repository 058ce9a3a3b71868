"""Structured Streaming jobs that keep scores, summaries and the warehouse up to date."""
