WITH lagged AS (
    SELECT *, if(user_id IS NOT NULL AND isfinite(amount),
        (epoch_us(broker_time) - epoch_us(event_time)) / 1e6, NULL) AS lag_seconds
    FROM {{decoded_messages}}
)
SELECT log_partition,
    timezone('UTC', date_trunc('hour', timezone('UTC', broker_time))) AS hour_start,
    count(*) AS messages, sum(coalesce(octet_length(payload), 0))::BIGINT AS payload_bytes,
    count(*) - count(lag_seconds) AS rejected, count(*) FILTER (lag_seconds > 120) AS delayed,
    max(lag_seconds) AS max_lag_seconds
FROM lagged
GROUP BY ALL
