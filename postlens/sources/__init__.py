"""Readers and writers: parquet tables, the CSV archive, JSON messages, the feed."""
