"""Readers and writers for input tables, merchant CSV, partitioned Parquet and run metadata."""
