"""Structured Streaming jobs: landing files are picked up as they arrive and merged
into published tables micro-batch by micro-batch."""
