WITH labels AS (
    SELECT user_id, window_start, bool_or(is_fraud_simulated IS TRUE) AS is_fraud
    FROM {{usable_payments}}
    GROUP BY ALL
)
SELECT *, risk_level <> 'LOW' AS is_flagged
FROM {{batch_risk_scores}} JOIN labels USING (user_id, window_start)
