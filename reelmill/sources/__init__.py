"""Readers and writers for files, Parquet tables, databases and message feeds. All locations are passed as arguments."""
