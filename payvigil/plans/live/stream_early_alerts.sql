WITH used AS {{usable_payments}},
counted AS (
    FROM {{daily_deliveries of used}}
    WHERE front IS NULL OR window_start + INTERVAL 3 MINUTE > front
)
SELECT user_id, window_start, received_at AS triggered_at,
    count(*) OVER by_arrival AS count_at_trigger, sum(amount) OVER by_arrival AS amount_at_trigger
FROM counted
WINDOW by_arrival AS (PARTITION BY user_id, window_start ORDER BY received_at)
QUALIFY row_number() OVER by_arrival = 6
