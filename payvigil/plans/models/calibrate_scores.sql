-- The least-squares rising fit at a score is the greatest, over all starts up to it, of the least
-- pooled fraud rate from that start to any end at or beyond it.
WITH totals AS (
    SELECT fraud_probability, count(*) AS windows, count(*) FILTER (is_fraud) AS fraud_windows,
        sum(windows) OVER rising AS windows_so_far, sum(fraud_windows) OVER rising AS fraud_so_far
    FROM {{labelled_scores}}
    GROUP BY fraud_probability
    WINDOW rising AS (ORDER BY fraud_probability)
),
spans AS (
    SELECT e.fraud_probability, e.windows, e.fraud_windows, min(
        (e.fraud_so_far - s.fraud_so_far + s.fraud_windows)
        / (e.windows_so_far - s.windows_so_far + s.windows)
    ) OVER (PARTITION BY s.fraud_probability ORDER BY e.fraud_probability DESC) AS least_rate
    FROM totals s JOIN totals e ON s.fraud_probability <= e.fraud_probability
)
SELECT fraud_probability, windows, fraud_windows, max(least_rate) AS calibrated_probability
FROM spans
GROUP BY ALL
