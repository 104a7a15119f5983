WITH timed AS (
    SELECT *, date_trunc('minute', event_time) AS window_start
    FROM payments
    WHERE event_time IS NOT NULL
)
SELECT * FROM {{minute_windows of timed}}
