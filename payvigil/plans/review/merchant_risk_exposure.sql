SELECT merchant, count(*) AS payment_count, count(DISTINCT user_id) AS users,
    sum(amount) AS total_amount, count(*) FILTER (is_flagged) AS flagged_payments,
    count(DISTINCT user_id) FILTER (is_flagged) AS flagged_users,
    coalesce(sum(amount) FILTER (is_flagged), 0) AS flagged_amount,
    flagged_payments / payment_count
        / nullif(sum(flagged_payments) OVER () / sum(payment_count) OVER (), 0) AS lift
FROM {{scored_payments}}
GROUP BY merchant
