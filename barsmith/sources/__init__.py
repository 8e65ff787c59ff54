"""Readers, ingest and validation of the vendor tables."""
