WITH cleaned AS (
    SELECT * REPLACE (
        coalesce(nullif(upper(trim(country, ' ')), ''), 'UNKNOWN') AS country,
        coalesce(nullif(upper(trim(device, ' ')), ''), 'UNKNOWN') AS device,
        coalesce(nullif(upper(trim(currency, ' ')), ''), 'UNKNOWN') AS currency
    )
    FROM {{scored_payments}}
)
SELECT country, device, currency, count(*) AS payment_count, count(DISTINCT user_id) AS users,
    count(*) FILTER (is_flagged) AS flagged_payments,
    count(*) FILTER (is_fraud_simulated) AS fraud_payments,
    coalesce(sum(amount) FILTER (is_fraud_simulated AND NOT is_flagged), 0) AS missed_amount
FROM cleaned
GROUP BY CUBE (country, device, currency)
HAVING count(*) > 0
