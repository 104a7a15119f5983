WITH RECURSIVE alerts AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY window_start) AS number,
        min(window_start) OVER (
            PARTITION BY user_id ORDER BY window_start
            RANGE BETWEEN INTERVAL 5 MINUTE FOLLOWING AND UNBOUNDED FOLLOWING
        ) AS next_allowed
    FROM {{scores_by_level}}
),
notified AS (
    SELECT *, 0::BIGINT AS suppressed_before FROM alerts WHERE number = 1
    UNION ALL
    SELECT a.*, a.number - n.number - 1
    FROM notified n JOIN alerts a ON a.user_id = n.user_id AND a.window_start = n.next_allowed
)
SELECT user_id, window_start, fraud_probability, risk_level, suppressed_before FROM notified
