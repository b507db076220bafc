"""Structured Streaming ingest of the end-of-day price feed."""
