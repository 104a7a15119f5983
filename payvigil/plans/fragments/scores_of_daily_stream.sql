-- The input holds accepted payments, which arrive in one delivery per day.
WITH counted AS (
    FROM {{daily_deliveries}}
    WHERE front IS NULL OR window_start + INTERVAL 3 MINUTE > front
),
closed AS (
    FROM {{minute_windows of counted}}
    WHERE window_end <= (SELECT max(event_time) FROM {input}) - INTERVAL 2 MINUTE
)
SELECT * FROM {{scores_against_stored_profiles of closed}}
