WITH used AS {{usable_payments}}
SELECT user_id, bursts.window_start, tx_count, transaction_id, event_time, amount
FROM {{minute_windows of used}} bursts JOIN used USING (user_id)
WHERE tx_count > 5 AND window_end <= (SELECT max(event_time) FROM used) - INTERVAL 2 MINUTE
    AND event_time >= window_end AND event_time < window_end + INTERVAL 5 MINUTE
