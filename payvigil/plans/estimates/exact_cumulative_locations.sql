-- The true values behind the merged daily summaries.
WITH used AS (SELECT *, timezone('UTC', received_at)::DATE AS arrived FROM {{usable_payments}}),
days AS (SELECT DISTINCT user_id, arrived AS delivery_day FROM used)
SELECT user_id, delivery_day, count(*) AS total_transactions, sum(amount) AS total_amount,
    count(DISTINCT country) FILTER (arrived = delivery_day) AS day_locations,
    count(DISTINCT country) AS distinct_locations
FROM days JOIN used USING (user_id)
WHERE arrived <= delivery_day
GROUP BY ALL
