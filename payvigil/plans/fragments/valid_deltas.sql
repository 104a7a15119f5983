SELECT DISTINCT *
FROM profile_deltas
WHERE user_id IS NOT NULL AND isfinite(total_amount) AND isfinite(max_transaction_amount)
