WITH timed AS (
    SELECT *, date_trunc('minute', event_time) AS window_start
    FROM payments
    WHERE event_time IS NOT NULL
),
delivered AS {{daily_deliveries of timed}},
counted AS (FROM delivered WHERE front IS NULL OR window_start + INTERVAL 3 MINUTE > front),
days AS (SELECT delivery_day, max(event_time) AS latest FROM delivered GROUP BY delivery_day)
SELECT windows.*, min(delivery_day) AS emitted_after
FROM {{minute_windows of counted}} windows JOIN days ON window_end <= latest - INTERVAL 2 MINUTE
GROUP BY ALL
