SELECT DISTINCT * EXCLUDE (batch_id)
FROM closed_windows
WHERE user_id IS NOT NULL AND isfinite(sum_amount) AND isfinite(avg_amount)
