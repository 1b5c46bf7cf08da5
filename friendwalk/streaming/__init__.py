"""Structured Streaming jobs: dedup, ingest, lookups, monitors and the continuous crawl."""
