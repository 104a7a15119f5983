SELECT log_partition, log_offset, broker_time, octet_length(payload) AS payload_bytes,
    if(broker_time < '2025-03-10 00:00:00Z', 1, 2) AS run_number
FROM payment_messages
WHERE broker_time >= '2025-03-08 00:00:00Z'
