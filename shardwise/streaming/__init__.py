"""Structured Streaming jobs: message ingest, running totals and sliding-hour counts."""
