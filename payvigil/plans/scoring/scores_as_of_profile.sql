WITH applied AS (
    SELECT w.*, count(d.user_id) AS applied_deltas, sum(d.total_amount) AS added_amount,
        sum(d.total_transactions) AS added_count
    FROM {{valid_closed_windows}} w
    LEFT JOIN {{valid_deltas}} d ON d.user_id = w.user_id AND d.last_updated <= w.window_start
    GROUP BY ALL
),
based AS (
    SELECT applied.* EXCLUDE (added_amount, added_count),
        if(applied_deltas = 0, avg_transaction_amount, coalesce(
            (coalesce(total_amount, 0) + added_amount)
            / nullif(coalesce(total_transactions, 0) + added_count, 0), 0
        )) AS baseline_amount
    FROM applied LEFT JOIN stored_profiles USING (user_id)
)
SELECT * EXCLUDE (applied_deltas, baseline_amount), applied_deltas, baseline_amount
FROM {{standard_scores of based}}
