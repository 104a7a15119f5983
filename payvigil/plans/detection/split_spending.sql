WITH marked AS (
    SELECT *, window_start > lag(window_start) OVER (PARTITION BY user_id ORDER BY window_start)
        + INTERVAL 2 MINUTE AS opens
    FROM stored_scores
    WHERE risk_level = 'LOW' AND isfinite(sum_amount) AND tx_count <= 5 AND sum_amount <= 1000
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY window_start) AS episode
    FROM marked
),
episodes AS (
    SELECT user_id, min(window_start) AS episode_start, max(window_end) AS episode_end,
        count(*) AS windows, sum(tx_count)::BIGINT AS tx_count, sum(sum_amount) AS sum_amount
    FROM numbered
    GROUP BY user_id, episode
)
SELECT *, tx_count > 5 AS split_count, sum_amount > 1000 AS split_amount
FROM episodes
WHERE tx_count > 5 OR sum_amount > 1000
