"""Readers and writers: delimited text, required-field Parquet, catalog tables, file listings."""
