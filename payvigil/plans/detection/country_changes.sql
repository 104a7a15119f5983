WITH sightings AS (
    SELECT DISTINCT user_id, event_time, upper(trim(country, ' ')) AS country
    FROM payments
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND trim(country, ' ') <> ''
)
SELECT *, lag(country) OVER in_order AS previous_country,
    lag(event_time) OVER in_order AS previous_time,
    (epoch_us(event_time) - epoch_us(previous_time)) / 1e6 AS gap_seconds
FROM sightings
WINDOW in_order AS (PARTITION BY user_id ORDER BY event_time, country)
QUALIFY country <> previous_country AND gap_seconds <= 3600
