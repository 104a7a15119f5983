WITH used AS (
    SELECT *, received_at >= window_start + INTERVAL 3 MINUTE AS is_late FROM {{usable_payments}}
),
on_time AS (FROM used WHERE NOT is_late),
late AS (
    SELECT user_id, window_start, count(*) AS late_payments FROM used WHERE is_late GROUP BY ALL
),
whole_windows AS {{minute_windows of used}},
first_windows AS {{minute_windows of on_time}}
SELECT whole.*, late_payments, earlier.fraud_probability AS previous_probability,
    earlier.risk_level AS previous_level
FROM {{scores_against_stored_profiles of whole_windows}} whole
JOIN late USING (user_id, window_start)
LEFT JOIN {{scores_against_stored_profiles of first_windows}} earlier USING (user_id, window_start)
