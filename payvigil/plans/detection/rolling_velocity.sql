SELECT DISTINCT ON (user_id, event_time) user_id, event_time,
    count(*) OVER last_minute AS rolling_count, sum(amount) OVER last_minute AS rolling_amount,
    count(*) OVER (PARTITION BY user_id, window_start) AS minute_count,
    minute_count <= 5 AS missed_by_minute
FROM {{usable_payments}}
WINDOW last_minute AS (
    PARTITION BY user_id ORDER BY epoch_us(event_time) RANGE 59999999 PRECEDING
)
QUALIFY rolling_count > 5
