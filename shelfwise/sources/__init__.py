"""Readers and writers: declared-schema Parquet tables, raw quoted dumps, CSV
folders, text lines, and run-versioned output folders."""
