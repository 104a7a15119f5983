SELECT *
FROM stored_scores
WHERE window_end >= '2025-02-19 12:00:00Z' AND window_end < '2025-02-22 00:00:00Z'
