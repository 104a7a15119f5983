SELECT DISTINCT fraud_probability AS cutoff, count(*) OVER at_least AS flagged,
    count(*) FILTER (is_fraud) OVER at_least AS true_positives,
    true_positives / flagged AS alert_precision,
    true_positives / nullif(count(*) FILTER (is_fraud) OVER (), 0) AS alert_recall,
    (flagged - true_positives) / nullif(count(*) FILTER (NOT is_fraud) OVER (), 0)
        AS false_positive_rate
FROM {{labelled_scores}}
WINDOW at_least AS (ORDER BY fraud_probability DESC)
