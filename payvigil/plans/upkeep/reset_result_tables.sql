WITH declared (table_name, column_name, ordinal, data_type) AS (VALUES
    ('scores', 'user_id', 1, 'bigint'),
    ('scores', 'window_start', 2, 'timestamp'),
    ('scores', 'window_end', 3, 'timestamp'),
    ('scores', 'tx_count', 4, 'bigint'),
    ('scores', 'sum_amount', 5, 'double'),
    ('scores', 'avg_amount', 6, 'double'),
    ('scores', 'amount_deviation_ratio', 7, 'double'),
    ('scores', 'velocity_prob', 8, 'double'),
    ('scores', 'amount_prob', 9, 'double'),
    ('scores', 'deviation_prob', 10, 'double'),
    ('scores', 'fraud_probability', 11, 'double'),
    ('scores', 'risk_level', 12, 'string'),
    ('profiles', 'user_id', 1, 'bigint'),
    ('profiles', 'total_transactions', 2, 'bigint'),
    ('profiles', 'total_amount', 3, 'double'),
    ('profiles', 'avg_transaction_amount', 4, 'double'),
    ('profiles', 'max_transaction_amount', 5, 'double'),
    ('profiles', 'distinct_locations', 6, 'bigint'),
    ('profiles', 'last_updated', 7, 'timestamp')
),
counts AS (
    SELECT 'scores' AS table_name, count(COLUMNS(*)) FROM stored_scores
    UNION ALL BY NAME
    SELECT 'profiles' AS table_name, count(COLUMNS(*)) FROM stored_profiles
),
filled AS (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE filled_rows
)
SELECT declared.*, column_name <> 'amount_deviation_ratio' AS required,
    column_name IN ('user_id', 'window_start') AS in_key, 0::BIGINT AS rows_after_reset, filled_rows
FROM declared JOIN filled USING (table_name, column_name)
