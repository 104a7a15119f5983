-- The input holds windows, each with its baseline_amount and the rules to score it by.
SELECT *,
    if(baseline_amount > 0 AND isfinite(baseline_amount), avg_amount / baseline_amount, 1)
        AS amount_deviation_ratio,
    if(tx_count > velocity_threshold,
        1 - exp(-pow(velocity_threshold, tx_count::DOUBLE + 1) / (tx_count::DOUBLE + 1)), 0)
        AS velocity_prob,
    if(baseline_amount > 0 AND isfinite(baseline_amount),
        1 / (1 + exp(-0.01 * (sum_amount - amount_threshold))), 0) AS amount_prob,
    CASE WHEN amount_deviation_ratio = 'Infinity' THEN 1
        WHEN amount_deviation_ratio > deviation_threshold
        THEN (amount_deviation_ratio - deviation_threshold) / (amount_deviation_ratio + 1)
        ELSE 0 END AS deviation_prob,
    round((1 - (1 - velocity_weight * velocity_prob) * (1 - amount_weight * amount_prob)
        * (1 - deviation_weight * deviation_prob))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE
        AS fraud_probability,
    CASE WHEN fraud_probability >= high_risk_threshold THEN 'HIGH'
        WHEN fraud_probability >= medium_risk_threshold THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM {input}
