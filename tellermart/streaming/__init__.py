"""Structured Streaming jobs: continuous ingestion, alerts and case matching."""
