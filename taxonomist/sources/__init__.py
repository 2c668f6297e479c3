"""Readers and ingest steps for the three taxonomy sources."""
