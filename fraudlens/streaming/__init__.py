"""Structured Streaming jobs: ingest into the store, running totals, preview."""
