"""Sketch-based approximate aggregation jobs."""
