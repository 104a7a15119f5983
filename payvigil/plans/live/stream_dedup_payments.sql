WITH complete AS (FROM {{accepted_messages}} WHERE transaction_id IS NOT NULL)
SELECT DISTINCT transaction_id, user_id, event_time, amount
FROM {{daily_deliveries of complete}}
WHERE front IS NULL OR event_time > date_trunc('millisecond', front) - INTERVAL 2 MINUTE
