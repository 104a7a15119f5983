SELECT user_id, window_start, risk_level, fraud_probability,
    count(*) OVER level / least(count(*) OVER level, 50) AS sample_weight
FROM stored_scores
WINDOW level AS (PARTITION BY risk_level)
QUALIFY 50 >= row_number() OVER (
    PARTITION BY risk_level
    ORDER BY md5('42:review:' || user_id || ':' || floor(epoch(window_start))::BIGINT), window_start
)
