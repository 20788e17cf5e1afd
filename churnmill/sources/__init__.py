"""Data sources and sinks: Parquet extracts, catalog tables and the shared scratch directory."""
