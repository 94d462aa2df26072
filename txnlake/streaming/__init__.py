"""Structured Streaming jobs: topic ingestion, incremental features and scoring."""
