-- The columns of a recovered monitor's result that do not depend on the timing of its streams.
WITH last_lot AS (
    SELECT log_partition, min(log_offset) AS first_offset
    FROM payment_messages
    WHERE broker_time >= TIMESTAMPTZ '2025-03-10 00:00:00Z'
    GROUP BY log_partition
),
used AS (
    SELECT *, coalesce(log_offset < first_offset, true) AS is_backfilled
    FROM {{accepted_messages}} LEFT JOIN last_lot USING (log_partition)
),
counted AS (
    FROM used
    QUALIFY is_backfilled OR coalesce(
        window_start + INTERVAL 3 MINUTE > max(event_time) FILTER (is_backfilled) OVER (), true
    )
)
SELECT user_id, window_start, window_end, tx_count, sum_amount, avg_amount, total_transactions,
    total_amount
FROM {{minute_windows of counted}} JOIN {{exact_profiles of used}} USING (user_id)
WHERE window_end <= (SELECT max(event_time) FROM used) - INTERVAL 2 MINUTE
