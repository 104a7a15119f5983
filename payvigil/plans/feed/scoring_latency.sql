WITH minutes AS (
    SELECT window_start, min(min(received_at)) OVER (
        ORDER BY window_start RANGE BETWEEN INTERVAL 3 MINUTE FOLLOWING AND UNBOUNDED FOLLOWING
    ) AS closed_at, (epoch_us(closed_at) - epoch_us(window_start)) / 1e6 - 60 AS wait
    FROM {{usable_payments}}
    GROUP BY window_start
)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', window_start))) AS hour_start,
    count(*) AS closed_periods, count(*) FILTER (wait < 120) AS closed_early,
    avg(wait) AS mean_wait_seconds, max(wait) AS max_wait_seconds
FROM minutes
WHERE closed_at IS NOT NULL
GROUP BY hour_start
