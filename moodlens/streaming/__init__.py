"""Structured Streaming jobs: post scoring, deduplicated scoring, upserts,
topic indexing and windowed counts."""
