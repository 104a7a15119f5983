SELECT transaction_id, user_id, event_time, amount, country, merchant, window_start, tx_count,
    fraud_probability,
    rank() OVER (PARTITION BY user_id, window_start ORDER BY amount DESC) AS amount_rank
FROM {{scored_payments}}
WHERE is_flagged
