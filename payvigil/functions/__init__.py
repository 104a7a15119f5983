"""Column expressions built on native Spark functions, for both batch and streaming queries."""
