"""Readers and writers for voter files, paginated APIs, CSV exports and Parquet tables."""
