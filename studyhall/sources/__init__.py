"""Table sources and sinks: Parquet directories, the writable store and CSV files."""
