"""Profiling operators for tables of any schema. Each returns a DataFrame."""
