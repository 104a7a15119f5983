WITH timed AS (
    SELECT *, min(event_time) FILTER (is_fraud_simulated) OVER (PARTITION BY user_id) AS fraud_at
    FROM {{usable_payments}}
),
merchants AS (
    SELECT merchant, count(DISTINCT user_id) AS customers,
        count(DISTINCT user_id) FILTER (fraud_at IS NOT NULL) AS victims
    FROM timed
    WHERE merchant <> '' AND (fraud_at IS NULL OR event_time < fraud_at)
    GROUP BY merchant
),
rated AS (SELECT *, sum(victims) OVER () / sum(customers) OVER () AS rate FROM merchants)
SELECT merchant, customers, victims, customers * rate AS expected_victims,
    (victims - customers * rate) / nullif(sqrt(customers * rate * (1 - rate)), 0) AS z_score
FROM rated
