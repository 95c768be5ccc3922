"""Structured Streaming variants of ingest, enrichment, quarantine and counting."""
