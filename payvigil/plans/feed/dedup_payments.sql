WITH totals AS (
    SELECT transaction_id, count(*) AS copies,
        count(DISTINCT (user_id, event_time, amount, currency, country, device, merchant,
            is_fraud_simulated)) > 1 AS conflicting
    FROM payments
    GROUP BY transaction_id
)
SELECT * FROM payments JOIN totals USING (transaction_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY received_at, user_id, event_time, amount, currency, country, device, merchant,
        is_fraud_simulated
)
UNION ALL
SELECT *, 1, false FROM payments WHERE transaction_id IS NULL
