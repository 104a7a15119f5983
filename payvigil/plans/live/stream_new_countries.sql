WITH firsts AS (
    SELECT user_id, upper(trim(country, ' ')) AS country, min(received_at) AS first_received_at
    FROM payments
    WHERE user_id IS NOT NULL AND trim(country, ' ') <> ''
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY user_id ORDER BY first_received_at) - 1 AS known_countries
FROM firsts
QUALIFY known_countries >= 1
