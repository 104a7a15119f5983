"""Structured Streaming jobs. Each is checkpointed and tolerates micro-batch replay."""
