SELECT *, date_trunc('minute', event_time) AS window_start
FROM payments
WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(amount)
