WITH listed AS (
    SELECT user_id, min(listed_at) AS first_listed_at
    FROM watched_users
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT user_id, first_listed_at, total_transactions, avg_transaction_amount, distinct_locations,
    count(window_start) AS windows, count(*) FILTER (risk_level IN ('MEDIUM', 'HIGH')) AS alerts,
    max(window_start) AS latest_window_start,
    arg_max(fraud_probability, window_start) AS latest_probability,
    arg_max(risk_level, window_start) AS latest_level
FROM listed LEFT JOIN stored_profiles USING (user_id) LEFT JOIN stored_scores USING (user_id)
GROUP BY ALL
