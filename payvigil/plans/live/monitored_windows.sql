-- The columns of the monitor's result that do not depend on how its two streams interleave.
SELECT user_id, window_start, window_end, tx_count, sum_amount, avg_amount, velocity_prob,
    total_transactions, total_amount
FROM {{stream_risk_scores}} JOIN {{upserted_profiles}} USING (user_id)
