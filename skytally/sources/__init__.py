"""Data sources and sinks: message feeds, Parquet tables and relational databases."""
