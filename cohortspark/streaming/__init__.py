"""Structured Streaming ingest of the fact table."""
