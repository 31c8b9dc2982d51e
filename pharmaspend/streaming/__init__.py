"""Structured Streaming versions of ingest, correction, alert and spend jobs."""
