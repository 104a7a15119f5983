SELECT user_id, count(*) AS total_transactions, sum(amount) AS total_amount,
    avg(amount) AS avg_transaction_amount, max(amount) AS max_transaction_amount,
    count(DISTINCT country) AS distinct_locations
FROM {input}
GROUP BY user_id
