"""Incremental (Structured Streaming) versions of the ingest and aggregation jobs."""
