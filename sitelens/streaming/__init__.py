"""Structured Streaming jobs: continuous ingest and reporting."""
