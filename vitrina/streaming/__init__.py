"""Continuous versions of the ingest and listing-state jobs (Structured Streaming)."""
