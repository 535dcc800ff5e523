"""Inputs and outputs: Parquet tables, CSV files and tar.gz landing bundles."""
