"""Data sources and sinks: input tables, message logs, Parquet tables and databases."""
