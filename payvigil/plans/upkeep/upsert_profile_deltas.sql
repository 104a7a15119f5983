WITH deltas AS (SELECT * EXCLUDE (batch_id) FROM {{valid_deltas}}),
parts AS (FROM deltas UNION ALL BY NAME FROM stored_profiles SEMI JOIN deltas USING (user_id))
SELECT user_id, sum(total_transactions)::BIGINT AS total_transactions,
    sum(total_amount) AS total_amount,
    coalesce(sum(total_amount) / nullif(sum(total_transactions), 0), 0) AS avg_transaction_amount,
    max(max_transaction_amount) AS max_transaction_amount,
    max(distinct_locations) AS distinct_locations, max(last_updated) AS last_updated
FROM parts
GROUP BY user_id
UNION ALL BY NAME
FROM stored_profiles ANTI JOIN deltas USING (user_id)
