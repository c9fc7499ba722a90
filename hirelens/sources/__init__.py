"""Readers and writers for CSV, Parquet, saved pages, dictionaries and versioned table directories."""
