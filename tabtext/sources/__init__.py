"""Readers and writers: named Parquet tables, delimited text, CSV line tables, models."""
