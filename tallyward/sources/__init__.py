"""Readers and writers for Parquet tables, CSV directories, relational databases and shared scratch space."""
