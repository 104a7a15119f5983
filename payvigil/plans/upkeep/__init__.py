"""Maintenance jobs for the result tables."""
