-- The area follows from the fraud windows' mid-ranks, as in the Mann-Whitney test.
WITH names (signal_name) AS (
    VALUES ('velocity_prob'), ('amount_prob'), ('deviation_prob'), ('fraud_probability')
),
rated AS (
    SELECT name AS signal_name, is_fraud, round(value::VARCHAR::DECIMAL(38, 20), 6)::DOUBLE AS value
    FROM (UNPIVOT {{labelled_scores}}
        ON velocity_prob, amount_prob, deviation_prob, fraud_probability)
),
ranked AS (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
    FROM rated
    WINDOW ascending AS (PARTITION BY signal_name ORDER BY value)
)
SELECT signal_name, count(*) FILTER (is_fraud) AS fraud_windows,
    count(*) FILTER (NOT is_fraud) AS other_windows,
    avg(value) FILTER (is_fraud) AS fraud_mean, avg(value) FILTER (NOT is_fraud) AS other_mean,
    (avg(mid_rank) FILTER (is_fraud) - (fraud_windows + 1) / 2) / nullif(other_windows, 0)
        AS roc_area
FROM names LEFT JOIN ranked USING (signal_name)
GROUP BY signal_name
