WITH used AS {{usable_payments}},
spread AS (
    SELECT user_id, amount,
        time_bucket(INTERVAL 15 SECOND, event_time) - to_seconds(unnest([0, 15, 30, 45]))
            AS window_start
    FROM used
)
SELECT *
FROM {{minute_windows of spread}}
WHERE tx_count > 5 AND window_end <= (SELECT max(event_time) FROM used) - INTERVAL 2 MINUTE
