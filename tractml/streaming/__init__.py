"""Structured Streaming jobs: incremental ingest, upserts, scoring and running profiles."""
