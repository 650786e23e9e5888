"""Warehouse ingestion: synthetic data, landing, loading, deletion and end-to-end pipelines."""
