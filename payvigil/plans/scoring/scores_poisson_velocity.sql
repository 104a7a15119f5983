SELECT user_id, window_start, tx_count, fraud_probability, risk_level,
    least(list_sum([exp(-5) * pow(5, k) / gamma(k + 1) FOR k IN range(least(tx_count, 100))]), 1)
        AS poisson_prob,
    round((1 - (1 - 0.4 * poisson_prob) * (1 - 0.4 * amount_prob) * (1 - 0.2 * deviation_prob))
        ::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS poisson_probability,
    CASE WHEN poisson_probability >= 0.8 THEN 'HIGH'
        WHEN poisson_probability >= 0.4 THEN 'MEDIUM' ELSE 'LOW' END AS poisson_level
FROM {{score_closed_windows}}
WHERE tx_count > 5
