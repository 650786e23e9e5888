"""Table import and export: CSV, relational databases and external Parquet files."""
