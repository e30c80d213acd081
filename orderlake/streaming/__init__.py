"""Structured Streaming: ingest of the order topic into the live table, and
dashboard metrics kept current as records arrive."""
