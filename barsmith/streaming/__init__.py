"""Continuous ingest of landed vendor rows with Structured Streaming."""
