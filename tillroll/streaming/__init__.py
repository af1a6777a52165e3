"""Structured Streaming jobs: landed files, cleaning and the weekly aggregate."""
