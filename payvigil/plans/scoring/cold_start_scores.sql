WITH known AS (
    FROM stored_profiles WHERE avg_transaction_amount > 0 AND isfinite(avg_transaction_amount)
),
based AS (
    SELECT *, (SELECT avg(avg_transaction_amount) FROM known) AS baseline_amount
    FROM {{valid_closed_windows}} ANTI JOIN known USING (user_id)
)
SELECT user_id, window_start, usual.tx_count, usual.sum_amount, usual.fraud_probability,
    usual.risk_level, baseline_amount AS fallback_baseline,
    fallback.fraud_probability AS fallback_probability, fallback.risk_level AS fallback_level
FROM {{score_closed_windows}} usual
JOIN {{standard_scores of based}} fallback USING (user_id, window_start)
