"""Structured Streaming jobs: incremental ingest of staged archive files and running type counts."""
