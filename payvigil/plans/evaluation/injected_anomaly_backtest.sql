WITH based AS (
    SELECT user_id, date_trunc('minute', event_time) AS window_start, count(*) AS tx_count,
        sum(amount) AS sum_amount, avg(amount) AS avg_amount,
        count(*) FILTER (anomaly_kind = 'large_amount') AS large_amounts,
        count(*) FILTER (anomaly_kind = 'geo_jump') AS geo_jumps,
        count(*) FILTER (anomaly_kind = 'burst') AS bursts,
        sum(sum(original_amount)) OVER per_user / sum(count(*)) OVER per_user AS baseline_amount
    FROM {{inject_anomalies}}
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(original_amount)
    GROUP BY user_id, window_start
    WINDOW per_user AS (PARTITION BY user_id)
)
SELECT user_id, window_start, b.tx_count, b.sum_amount AS sum_before,
    b.fraud_probability AS probability_before, b.risk_level AS level_before,
    large_amounts, geo_jumps, bursts, a.sum_amount AS sum_after,
    a.fraud_probability AS probability_after, a.risk_level AS level_after
FROM {{batch_risk_scores}} b JOIN {{standard_scores of based}} a USING (user_id, window_start)
