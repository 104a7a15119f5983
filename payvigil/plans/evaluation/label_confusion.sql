SELECT timezone('UTC', window_start)::DATE AS window_day,
    count(*) FILTER (is_flagged AND is_fraud) AS true_positives,
    count(*) FILTER (is_flagged AND NOT is_fraud) AS false_positives,
    count(*) FILTER (NOT is_flagged AND is_fraud) AS false_negatives,
    count(*) FILTER (NOT is_flagged AND NOT is_fraud) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS alert_precision,
    true_positives / nullif(true_positives + false_negatives, 0) AS alert_recall
FROM {{labelled_scores}}
GROUP BY window_day
