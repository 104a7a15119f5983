"""Payment feed jobs."""
