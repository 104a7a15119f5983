WITH RECURSIVE amounts AS (
    SELECT user_id, (round(amount::VARCHAR::DECIMAL(38, 20), 2) * 100)::HUGEINT AS cents
    FROM {{usable_payments}}
    WHERE amount BETWEEN 0.01 AND 1e9
),
steps AS (
    SELECT user_id, list(cents) AS kept, 0 AS cuts FROM amounts GROUP BY user_id
    UNION ALL
    SELECT user_id, [cents FOR cents IN kept IF cents * size <= 3 * total], cuts + 1
    FROM (SELECT *, len(kept) AS size, list_sum(kept) AS total FROM steps)
    WHERE list_max(kept) * size > 3 * total
)
SELECT user_id, max(len(kept)) AS payment_count, arg_min(list_avg(kept), cuts) / 100 AS plain_mean,
    min(len(kept)) AS kept_payments, arg_max(list_avg(kept), cuts) / 100 AS trimmed_mean,
    min(list_max(kept)) / 100 AS kept_max, max(cuts) AS rounds
FROM steps
GROUP BY user_id
