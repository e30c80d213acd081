"""Readers and writers: declared-schema tables, the live table, the archive,
the summary, the order topic, and CSV/JSON exchange files."""
