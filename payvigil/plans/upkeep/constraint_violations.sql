WITH filled AS (
    SELECT 'staged_scores' AS table_name, count(*) AS checked_rows,
        count(COLUMNS(* EXCLUDE (stage_id, amount_deviation_ratio)))
    FROM staged_scores
    UNION ALL BY NAME
    SELECT 'profile_deltas' AS table_name, count(*) AS checked_rows,
        count(COLUMNS(* EXCLUDE (batch_id)))
    FROM profile_deltas
)
SELECT table_name, 'not_null' AS rule, name AS column_name, checked_rows - value AS violations,
    checked_rows
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, checked_rows)))
UNION ALL
SELECT 'staged_scores', 'unique_key', 'key', count(key) - count(DISTINCT key), count(*)
FROM (SELECT user_id || ' ' || epoch_us(window_start) AS key FROM staged_scores)
UNION ALL
SELECT 'profile_deltas', 'unique_key', 'key', count(key) - count(DISTINCT key), count(*)
FROM (SELECT user_id || ' ' || batch_id AS key FROM profile_deltas)
UNION ALL
SELECT 'staged_scores', 'max_length', 'risk_level', count(*) FILTER (length(risk_level) > 10),
    count(*)
FROM staged_scores
