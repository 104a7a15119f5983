"""Supplementary fraud detection jobs."""
