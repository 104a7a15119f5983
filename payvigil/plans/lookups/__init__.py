"""Lookup queries on the result tables."""
