"""I/O for CSV exports, Parquet tables and shared scratch storage."""
