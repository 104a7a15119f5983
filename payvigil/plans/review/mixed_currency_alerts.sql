WITH parts AS (
    SELECT user_id, window_start, tx_count, sum_amount, fraud_probability,
        upper(trim(currency, ' ')) AS code, sum(amount) AS spent
    FROM {{scored_payments}}
    WHERE is_flagged AND code <> ''
    GROUP BY ALL
)
SELECT user_id, window_start, tx_count, sum_amount, fraud_probability, count(*) AS currencies,
    first(code ORDER BY spent DESC, code) AS main_currency, max(spent) AS main_amount
FROM parts
GROUP BY ALL
HAVING count(*) > 1
