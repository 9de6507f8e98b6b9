"""Structured Streaming jobs: incremental file landing, live trip aggregates and video deduplication."""
