"""I/O for tables, export files, directory listings and crash-safe Parquet sinks."""
