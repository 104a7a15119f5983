-- The fields that must come back from publishing; the payload's spelling is open.
SELECT transaction_id, user_id,
    strftime(timezone('UTC', event_time), '%Y-%m-%dT%H:%M:%S.%f+00:00') AS timestamp_text,
    if(isfinite(amount), amount, NULL) AS amount,
    currency, country, device, merchant, is_fraud_simulated
FROM payments
