WITH texts AS (SELECT *, try(decode(payload)) AS text FROM payment_messages),
objects AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS object FROM texts
)
SELECT log_partition, log_offset, broker_time, payload, object,
    object ->> 'transaction_id' AS transaction_id,
    CASE WHEN json_type(object, '$.user_id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(object ->> 'user_id' AS BIGINT) END AS user_id,
    object ->> 'timestamp' AS timestamp_text,
    CASE WHEN json_type(object, '$.amount') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
        THEN try_cast(object ->> 'amount' AS DOUBLE) END AS amount,
    object ->> 'currency' AS currency,
    object ->> 'country' AS country,
    object ->> 'device' AS device,
    object ->> 'merchant' AS merchant,
    CASE WHEN json_type(object, '$.is_fraud_simulated') = 'BOOLEAN'
        THEN (object ->> 'is_fraud_simulated') = 'true' END AS is_fraud_simulated,
    CASE WHEN regexp_matches(timestamp_text, '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d') THEN try_cast(
        timestamp_text || if(regexp_matches(timestamp_text[11:], '[Z+-]'), '', 'Z') AS TIMESTAMPTZ
    ) END AS event_time
FROM objects
