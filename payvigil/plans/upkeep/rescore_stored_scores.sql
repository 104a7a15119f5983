WITH rescored AS (
    SELECT *, CASE
        WHEN window_end >= '2025-02-21 00:00:00Z' AND window_end < '2025-02-26 00:00:00Z'
            AND isfinite(velocity_prob) AND isfinite(amount_prob) AND isfinite(deviation_prob)
        THEN round((1 - (1 - 0.6 * velocity_prob) * (1 - 0.6 * amount_prob)
            * (1 - 0.3 * deviation_prob))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE END AS new_score
    FROM stored_scores
)
SELECT user_id, window_start, coalesce(new_score, fraud_probability) AS fraud_probability,
    CASE WHEN new_score IS NULL THEN risk_level WHEN new_score >= 0.8 THEN 'HIGH'
        WHEN new_score >= 0.4 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
    rescored.risk_level AS previous_level
FROM rescored
