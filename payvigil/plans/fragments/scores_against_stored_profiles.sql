-- The input holds windows.
WITH based AS (
    SELECT w.*, avg_transaction_amount AS baseline_amount
    FROM {input} w LEFT JOIN stored_profiles USING (user_id)
)
SELECT * EXCLUDE (baseline_amount) FROM {{standard_scores of based}}
