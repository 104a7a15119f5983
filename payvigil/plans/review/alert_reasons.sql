WITH weighted AS (
    SELECT *, 0.4 * velocity_prob AS v, 0.4 * amount_prob AS a, 0.2 * deviation_prob AS d
    FROM {{scores_by_level}}
    WHERE isfinite(velocity_prob) AND isfinite(amount_prob) AND isfinite(deviation_prob)
)
SELECT user_id, window_start, fraud_probability,
    CASE greatest(v, a, d) WHEN v THEN 'velocity' WHEN a THEN 'amount' ELSE 'deviation' END
        AS main_signal,
    greatest(v, a, d) AS main_strength,
    round((1 - CASE main_signal WHEN 'velocity' THEN (1 - a) * (1 - d)
        WHEN 'amount' THEN (1 - v) * (1 - d)
        ELSE (1 - v) * (1 - a) END)::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS probability_without,
    probability_without < 0.4 AS decisive
FROM weighted
