WITH used AS {{usable_payments}}
SELECT transaction_id, user_id, event_time, amount, received_at,
    window_start + INTERVAL 1 MINUTE AS window_end,
    date_trunc('minute', front - INTERVAL 2 MINUTE) AS closed_through
FROM {{daily_deliveries of used}}
WHERE window_end <= closed_through
