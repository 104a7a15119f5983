WITH checked AS (
    SELECT stage_id, user_id, window_start,
        CASE WHEN user_id IS NULL OR window_start IS NULL OR window_end IS NULL
                OR tx_count IS NULL OR sum_amount IS NULL OR avg_amount IS NULL
                OR velocity_prob IS NULL OR amount_prob IS NULL OR deviation_prob IS NULL
                OR fraud_probability IS NULL OR risk_level IS NULL THEN 'missing_value'
            WHEN length(risk_level) > 10 THEN 'label_too_long'
            WHEN EXISTS (
                FROM stored_scores t WHERE t.user_id = s.user_id AND t.window_start = s.window_start
            ) THEN 'already_stored' END AS fault
    FROM staged_scores s
)
SELECT stage_id, user_id, window_start, coalesce(fault, if(
    stage_id = min(stage_id) OVER (PARTITION BY user_id, window_start, fault),
    'loaded', 'repeated_key'
)) AS outcome
FROM checked
