"""Structured Streaming jobs: continuous ingest and mart maintenance."""
