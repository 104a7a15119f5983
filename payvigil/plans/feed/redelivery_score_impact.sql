WITH kept AS (
    SELECT *, date_trunc('minute', event_time) AS window_start
    FROM {{dedup_payments}}
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(amount)
)
SELECT user_id, window_start, a.tx_count, a.fraud_probability, a.risk_level,
    coalesce(d.tx_count, 0) AS dedup_count, d.fraud_probability AS dedup_probability,
    d.risk_level AS dedup_level,
    a.risk_level <> 'LOW' AND coalesce(d.risk_level, 'LOW') = 'LOW' AS false_alert
FROM {{batch_risk_scores}} a
LEFT JOIN {{scores_against_own_mean of kept}} d USING (user_id, window_start)
WHERE a.tx_count IS DISTINCT FROM d.tx_count OR a.risk_level IS DISTINCT FROM d.risk_level
