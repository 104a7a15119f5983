WITH used AS (
    SELECT * REPLACE (
        nullif(upper(trim(country, ' ')), '') AS country,
        nullif(upper(trim(device, ' ')), '') AS device
    )
    FROM {{usable_payments}}
),
counted AS (
    SELECT *, count(country) OVER (PARTITION BY user_id, country) AS country_count,
        count(device) OVER (PARTITION BY user_id, device) AS device_count
    FROM used
),
habits AS (
    SELECT user_id, first(country ORDER BY country_count DESC, country) AS home_country,
        first(device ORDER BY device_count DESC, device) AS usual_device,
        list(amount ORDER BY amount)[(count(*) + 1) // 2] AS typical_amount
    FROM counted
    GROUP BY user_id
)
SELECT transaction_id, user_id, event_time, amount, home_country, usual_device, typical_amount,
    typical_amount > 0 AND amount >= 5 * typical_amount AS is_large,
    (country <> home_country) IS TRUE AS is_away,
    (device <> usual_device) IS TRUE AS is_other_device
FROM used JOIN habits USING (user_id)
WHERE is_large OR is_away OR is_other_device
