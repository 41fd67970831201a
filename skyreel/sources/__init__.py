"""Readers and writers: Parquet tables, CSV files and keyed result tables."""
