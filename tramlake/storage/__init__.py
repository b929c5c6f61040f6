"""Storage layer: atomically published Parquet tables and shared work folders."""
