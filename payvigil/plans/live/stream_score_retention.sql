WITH dated AS (
    SELECT *, timezone('UTC', window_end)::DATE AS day,
        risk_level = 'LOW' AND day <= max(day) OVER () - 7 AS has_expired
    FROM stored_scores
)
SELECT 'window' AS kind, user_id, window_start AS period_start, 1::BIGINT AS windows, tx_count,
    sum_amount, fraud_probability AS peak_probability
FROM dated
WHERE NOT has_expired
UNION ALL
SELECT 'day', user_id, timezone('UTC', day::TIMESTAMP), count(*), sum(tx_count)::BIGINT,
    sum(sum_amount), max(fraud_probability)
FROM dated
WHERE has_expired
GROUP BY user_id, day
