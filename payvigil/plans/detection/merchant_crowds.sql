WITH minutes AS (
    SELECT merchant, window_start AS minute_start, count(DISTINCT user_id) AS users,
        count(*) AS payment_count, sum(amount) AS total_amount
    FROM {{usable_payments}}
    WHERE merchant <> ''
    GROUP BY merchant, window_start
),
margins AS (
    SELECT *, sum(users) OVER (PARTITION BY merchant) - users AS here_at_other_times,
        sum(users) OVER (PARTITION BY minute_start) - users AS elsewhere_now,
        sum(users) OVER () - here_at_other_times - elsewhere_now - users AS all_the_rest,
        count(DISTINCT minute_start) OVER () - 1 AS other_minutes
    FROM minutes
)
SELECT merchant, minute_start, users, payment_count, total_amount,
    (here_at_other_times::DOUBLE + 0.5) * (elsewhere_now + 1)
        / greatest(all_the_rest + other_minutes, 1) AS expected_users,
    sqrt(greatest(2 * (users * ln(users / expected_users) - users + expected_users), 0)) AS z_score
FROM margins
WHERE users >= 3 AND users > expected_users AND z_score >= 4
