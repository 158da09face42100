"""Data I/O: schema definitions, CSV and Parquet readers and writers, and shared scratch storage."""
