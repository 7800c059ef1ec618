"""Readers and writers: Parquet and catalog tables, and comma-separated files."""
