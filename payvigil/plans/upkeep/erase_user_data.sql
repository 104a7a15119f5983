WITH owners AS (
    SELECT 'scores' AS store_name, user_id FROM stored_scores
    UNION ALL SELECT 'profiles', user_id FROM stored_profiles
    UNION ALL SELECT 'messages', user_id FROM {{decoded_messages}}
),
listed AS (SELECT DISTINCT user_id, true AS is_listed FROM watched_users)
SELECT store_name, user_id, count(*) AS rows_before,
    count(*) FILTER (is_listed IS NULL) AS rows_after
FROM owners LEFT JOIN listed USING (user_id)
GROUP BY store_name, user_id
