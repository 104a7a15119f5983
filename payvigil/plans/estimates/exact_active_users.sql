-- The true values behind the estimated active and alerted users.
WITH dated AS (
    SELECT user_id, timezone('UTC', window_start)::DATE AS seen,
        if(risk_level IN ('MEDIUM', 'HIGH'), user_id, NULL) AS alerted
    FROM stored_scores
)
SELECT window_day, count(*) FILTER (seen = window_day) AS windows,
    count(DISTINCT user_id) FILTER (seen = window_day) AS active_users,
    count(DISTINCT alerted) FILTER (seen = window_day) AS alerted_users,
    count(DISTINCT user_id) AS active_users_7d, count(DISTINCT alerted) AS alerted_users_7d
FROM (SELECT DISTINCT seen AS window_day FROM dated)
JOIN dated ON seen BETWEEN window_day - 6 AND window_day
GROUP BY window_day
