"""Structured Streaming jobs over landing folders: incremental refresh, tick deduplication, sentiment."""
