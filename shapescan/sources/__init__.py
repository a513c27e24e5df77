"""Readers and writers for Parquet tables, CSV files, delivered records and stored results."""
