"""Structured Streaming jobs: ingest to bronze/silver/dead letter, and streaming aggregates."""
