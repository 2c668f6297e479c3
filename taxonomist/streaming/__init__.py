"""Structured Streaming ingest of catalog records."""
