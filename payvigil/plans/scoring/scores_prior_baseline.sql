WITH used AS {{usable_payments}},
based AS (
    SELECT *, coalesce(sum(tx_count) OVER earlier, 0)::BIGINT AS prior_payments,
        sum(sum_amount) OVER earlier / sum(tx_count) OVER earlier AS baseline_amount
    FROM {{minute_windows of used}}
    WINDOW earlier AS (
        PARTITION BY user_id ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT * EXCLUDE (prior_payments, baseline_amount), prior_payments, baseline_amount
FROM {{standard_scores of based}}
