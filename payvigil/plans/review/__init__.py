"""Alert review jobs."""
