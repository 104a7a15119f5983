SELECT log_partition, log_offset, broker_time,
    CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
        WHEN object IS NULL THEN 'malformed'
        WHEN user_id IS NULL THEN 'no_user'
        WHEN event_time IS NULL THEN 'no_time'
        WHEN isfinite(amount) IS NOT TRUE THEN 'no_amount' END AS reason,
    coalesce(octet_length(payload), 0) AS payload_bytes
FROM {{decoded_messages}}
WHERE reason IS NOT NULL
