"""Writing and maintaining Parquet tables."""
