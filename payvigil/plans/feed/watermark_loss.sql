WITH fronted AS (
    SELECT *, max(event_time) OVER (
        ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS front
    FROM {{usable_payments}}
)
SELECT delay_seconds, count(user_id) AS lost_payments, coalesce(sum(amount), 0) AS lost_amount,
    count(DISTINCT (user_id, window_start)) FILTER (user_id IS NOT NULL) AS affected_windows,
    count(user_id) / nullif((SELECT count(*) FROM fronted), 0) AS lost_share
FROM (VALUES (0), (30), (120), (300), (900), (3600), (86400)) delays (delay_seconds)
LEFT JOIN fronted ON window_start + to_seconds(60 + delay_seconds) <= front
GROUP BY delay_seconds
