"""Structured Streaming jobs: landing pages as they arrive, running statistics."""
