SELECT * FROM stored_profiles WHERE last_updated >= '2025-02-26 00:00:00Z'
