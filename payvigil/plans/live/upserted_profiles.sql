-- The stored profile table after the message stream, but for the time of writing.
SELECT user_id,
    coalesce(old.total_transactions, 0) + coalesce(new.total_transactions, 0) AS total_transactions,
    coalesce(old.total_amount, 0) + coalesce(new.total_amount, 0) AS total_amount,
    coalesce(
        (coalesce(old.total_amount, 0) + new.total_amount)
        / (coalesce(old.total_transactions, 0) + new.total_transactions),
        old.avg_transaction_amount
    ) AS avg_transaction_amount,
    greatest(old.max_transaction_amount, new.max_transaction_amount) AS max_transaction_amount,
    greatest(old.distinct_locations, new.distinct_locations) AS distinct_locations
FROM stored_profiles old FULL JOIN {{streamed_profiles}} new USING (user_id)
