WITH marked AS (
    SELECT *,
        log_offset - 1 - lag(log_offset, 1, log_offset - 1) OVER (
            PARTITION BY log_partition ORDER BY log_offset
        ) AS skipped,
        row_number() OVER (
            PARTITION BY payload ORDER BY broker_time, log_partition, log_offset
        ) AS copy_number
    FROM payment_messages
)
SELECT log_partition, count(*) AS messages, min(log_offset) AS first_offset,
    max(log_offset) AS last_offset, count(*) FILTER (skipped > 0) AS gaps,
    sum(skipped)::BIGINT AS missing_offsets, max(skipped) AS largest_gap,
    count(*) FILTER (copy_number > 1 AND octet_length(payload) > 0) AS redelivered
FROM marked
GROUP BY log_partition
