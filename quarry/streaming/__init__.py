"""Structured Streaming jobs: windowed counts, trending tags, record parsing and model scoring."""
