-- The input holds windows, each with its baseline_amount.
WITH ruled AS (
    SELECT *, 5 AS velocity_threshold, 1000 AS amount_threshold, 3 AS deviation_threshold,
        0.8 AS high_risk_threshold, 0.4 AS medium_risk_threshold,
        0.4 AS velocity_weight, 0.4 AS amount_weight, 0.2 AS deviation_weight
    FROM {input}
)
SELECT * EXCLUDE (velocity_threshold, amount_threshold, deviation_threshold, high_risk_threshold,
    medium_risk_threshold, velocity_weight, amount_weight, deviation_weight)
FROM {{scores_under_rules of ruled}}
