"""Readers and writers for file trees, CSV, JSON Lines and Parquet tables."""
