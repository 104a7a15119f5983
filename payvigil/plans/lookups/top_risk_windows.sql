SELECT row_number() OVER (ORDER BY fraud_probability DESC, user_id, window_start)::INT
    AS risk_rank, *
FROM stored_scores
WHERE NOT isnan(fraud_probability)
QUALIFY risk_rank <= 100
