"""Data sources and sinks: the warehouse, CSV files, Parquet tables and databases."""
