WITH used AS {{accepted_messages}},
closed AS (
    FROM {{minute_windows of used}}
    WHERE window_end <= (SELECT max(event_time) FROM used) - INTERVAL 2 MINUTE
)
SELECT * FROM {{scores_against_stored_profiles of closed}}
