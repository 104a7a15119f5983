WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
        + INTERVAL 2 MINUTE AS opens
    FROM {{usable_payments}}
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time) AS number
    FROM marked
)
SELECT user_id, min(event_time) AS session_start,
    max(event_time) + INTERVAL 2 MINUTE AS session_end, count(*) AS tx_count,
    sum(amount) AS sum_amount, max(amount) AS max_amount
FROM numbered
GROUP BY user_id, number
HAVING session_end
    <= (SELECT date_trunc('millisecond', max(event_time)) FROM marked) - INTERVAL 2 MINUTE
