"""Structured Streaming jobs: payment and order totals over the current
version of each key, and continuous ingestion of uploaded files."""
