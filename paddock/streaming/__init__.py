"""Structured Streaming runs of the ingest jobs over landed files."""
