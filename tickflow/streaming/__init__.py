"""Structured Streaming forms of the ingest, metric and feed-health jobs."""
