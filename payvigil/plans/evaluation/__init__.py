"""Scorer evaluation jobs."""
