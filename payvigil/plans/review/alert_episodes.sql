WITH marked AS (
    SELECT *, window_start > lag(window_start) OVER (PARTITION BY user_id ORDER BY window_start)
        + INTERVAL 5 MINUTE AS opens
    FROM {{scores_by_level}}
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY window_start) AS episode
    FROM marked
)
SELECT user_id, min(window_start) AS episode_start, max(window_end) AS episode_end,
    count(*) AS alerts, sum(tx_count)::BIGINT AS tx_count, sum(sum_amount) AS sum_amount,
    max(fraud_probability) AS peak_probability,
    first(window_start ORDER BY fraud_probability DESC, window_start) AS peak_start
FROM numbered
GROUP BY user_id, episode
