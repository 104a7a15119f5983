SELECT * EXCLUDE (broker_time, payload, object), broker_time AS received_at,
    date_trunc('minute', event_time) AS window_start
FROM {{decoded_messages}}
WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(amount)
