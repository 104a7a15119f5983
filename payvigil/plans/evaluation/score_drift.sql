WITH days AS (
    SELECT timezone('UTC', window_start)::DATE AS window_day, count(*) AS windows,
        avg(fraud_probability) AS mean_probability,
        histogram(len([cut FOR cut IN [0.0001, 0.001, 0.01, 0.1, 0.4, 0.6]
            IF fraud_probability >= cut])) AS by_band
    FROM stored_scores
    WHERE isfinite(fraud_probability)
    GROUP BY window_day
),
bands AS (
    SELECT *, coalesce(by_band[band], 0) AS in_band
    FROM (SELECT *, unnest(range(7)) AS band FROM days)
),
shares AS (
    SELECT *, coalesce(sum(windows) OVER earlier, 0)::BIGINT AS earlier_windows,
        (in_band + 1) / (windows + 7) AS p,
        (sum(in_band) OVER earlier + 1) / (earlier_windows + 7) AS q
    FROM bands
    WINDOW earlier AS (
        PARTITION BY band ORDER BY window_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT window_day, windows, mean_probability, earlier_windows,
    sum((p - q) * ln(p / q)) AS stability_index
FROM shares
GROUP BY ALL
