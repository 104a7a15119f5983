-- NaN is above every number, so a difference with a value that is not finite is always too large.
SELECT user_id, window_start,
    abs(velocity_prob - if(tx_count > 5, 1, 0)) > 0.0001 AS bad_velocity,
    amount_prob <> 0 AND abs(amount_prob - 1 / (1 + exp(-0.01 * (sum_amount - 1000)))) > 0.0001
        AS bad_amount,
    r IS NOT NULL AND abs(deviation_prob - if(r > 3, (r - 3) / (r + 1), 0)) > 0.0001
        AS bad_deviation,
    abs(fraud_probability - (1 - (1 - 0.4 * velocity_prob) * (1 - 0.4 * amount_prob)
        * (1 - 0.2 * deviation_prob))) > 0.0001 AS bad_probability,
    risk_level <> CASE WHEN fraud_probability >= 0.8 THEN 'HIGH'
        WHEN fraud_probability >= 0.4 THEN 'MEDIUM' ELSE 'LOW' END AS bad_level
FROM (SELECT *, amount_deviation_ratio AS r FROM stored_scores)
WHERE bad_velocity OR bad_amount OR bad_deviation OR bad_probability OR bad_level
