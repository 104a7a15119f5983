WITH candidates AS (
    SELECT timezone('UTC', window_start)::DATE AS window_day, user_id, count(*) AS alerts,
        max(fraud_probability) AS peak_probability, sum(sum_amount) AS alert_amount
    FROM {{scores_by_level}}
    WHERE NOT isnan(fraud_probability)
    GROUP BY ALL
)
SELECT window_day, user_id, row_number() OVER (
    PARTITION BY window_day ORDER BY peak_probability DESC, alerts DESC, user_id
)::INT AS queue_rank, alerts, peak_probability, alert_amount
FROM candidates c
WHERE NOT EXISTS (
    FROM watched_users w WHERE w.user_id = c.user_id AND timezone('UTC', listed_at) < window_day
)
QUALIFY queue_rank <= 20
