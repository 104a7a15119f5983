WITH recent AS (
    SELECT user_id, count(*) AS payments, avg(amount) AS recent_mean
    FROM {{usable_payments}}
    GROUP BY user_id
)
SELECT user_id, coalesce(payments, 0) AS recent_payments, recent_mean,
    avg_transaction_amount AS stored_mean,
    if(stored_mean > 0 AND isfinite(stored_mean), recent_mean / stored_mean, NULL) AS drift_ratio,
    CASE WHEN stored_mean IS NULL THEN 'new' WHEN payments IS NULL THEN 'idle'
        WHEN drift_ratio IS NULL THEN 'no_baseline' WHEN drift_ratio > 3 THEN 'up'
        WHEN drift_ratio < 1 / 3 THEN 'down' ELSE 'steady' END AS status
FROM recent FULL JOIN stored_profiles USING (user_id)
