WITH settings AS (
    FROM risk_settings
    WHERE least(window_seconds, velocity_threshold, amount_threshold, deviation_threshold) > 0
        AND isfinite(COLUMNS('threshold|weight')::DOUBLE)
),
used AS (
    SELECT *, avg(amount) OVER (PARTITION BY user_id) AS baseline_amount,
        unnest((SELECT list(setting_id) FROM settings)) AS setting_id
    FROM {{usable_payments}}
),
ruled AS (
    SELECT settings.*, user_id, floor(epoch_us(event_time) / (1e6 * window_seconds)) AS period,
        baseline_amount, count(*) AS tx_count, sum(amount) AS sum_amount,
        avg(amount) AS avg_amount, bool_or(is_fraud_simulated) AS is_fraud
    FROM used JOIN settings USING (setting_id)
    GROUP BY ALL
)
SELECT setting_id, count(*) FILTER (risk_level = 'LOW') AS low_windows,
    count(*) FILTER (risk_level = 'MEDIUM') AS medium_windows,
    count(*) FILTER (risk_level = 'HIGH') AS high_windows,
    count(*) FILTER (is_fraud) AS fraud_windows,
    count(*) FILTER (is_fraud AND risk_level <> 'LOW') AS caught_windows,
    caught_windows / nullif(medium_windows + high_windows, 0) AS alert_precision,
    caught_windows / nullif(fraud_windows, 0) AS alert_recall
FROM settings LEFT JOIN {{scores_under_rules of ruled}} USING (setting_id)
GROUP BY setting_id
