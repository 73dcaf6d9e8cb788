"""Readers and writers: parquet tables, the CSV lake and the warehouse."""
