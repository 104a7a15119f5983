WITH dated AS (SELECT *, timezone('UTC', received_at)::DATE AS arrived FROM payments)
SELECT delivery_day, user_id, count(*) AS total_transactions, sum(amount) AS total_amount,
    avg(amount) AS avg_transaction_amount, max(amount) AS max_transaction_amount
FROM (SELECT DISTINCT arrived AS delivery_day FROM dated) JOIN dated ON arrived <= delivery_day
GROUP BY ALL
