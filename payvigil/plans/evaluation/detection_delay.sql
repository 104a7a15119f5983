-- An alert is raised three minutes after its window starts: one to end, two for the watermark.
WITH used AS (
    SELECT *, received_at < window_start + INTERVAL 3 MINUTE AS is_on_time FROM {{usable_payments}}
),
alerts AS (
    WITH payments AS (SELECT * EXCLUDE (window_start) FROM used WHERE is_on_time)
    SELECT user_id, window_start, window_start + INTERVAL 3 MINUTE AS raised_at
    FROM {{scores_prior_baseline}}
    WHERE risk_level <> 'LOW'
),
timed AS (
    SELECT *, timezone('UTC', event_time)::DATE AS fraud_day,
        min(raised_at) FILTER (is_on_time) OVER (PARTITION BY user_id, fraud_day) AS alerted_at
    FROM used LEFT JOIN alerts USING (user_id, window_start)
    WHERE is_fraud_simulated
)
SELECT user_id, fraud_day, min(event_time) AS first_fraud_at, alerted_at,
    (epoch_us(alerted_at) - epoch_us(min(event_time))) / 1e6 AS delay_seconds,
    count(*) AS fraud_payments, sum(amount) AS fraud_amount,
    coalesce(sum(amount) FILTER (event_time >= alerted_at), 0) AS stoppable_amount
FROM timed
GROUP BY user_id, fraud_day, alerted_at
