WITH ruled AS (
    SELECT user_id, timezone('UTC', ts::DATE::TIMESTAMP) AS window_start, count(*) AS tx_count,
        sum(value) AS sum_amount, avg(value) AS avg_amount,
        sum(sum(value)) OVER per_user / sum(count(*)) OVER per_user AS baseline_amount,
        5 AS velocity_threshold, 250 AS amount_threshold, 3 AS deviation_threshold,
        0.6 AS high_risk_threshold, 0.4 AS medium_risk_threshold,
        0.4 AS velocity_weight, 0.4 AS amount_weight, 0.2 AS deviation_weight
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
    GROUP BY user_id, window_start
    WINDOW per_user AS (PARTITION BY user_id)
)
SELECT user_id, window_start, window_start + INTERVAL 24 HOUR AS window_end, tx_count, sum_amount,
    avg_amount, amount_deviation_ratio, velocity_prob, amount_prob, deviation_prob,
    fraud_probability, risk_level
FROM {{scores_under_rules of ruled}}
