SELECT *, risk_level <> 'LOW' AS is_flagged
FROM {{usable_payments}} JOIN {{batch_risk_scores}} USING (user_id, window_start)
