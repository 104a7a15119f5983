WITH hours AS (
    SELECT timezone('UTC', date_trunc('hour', timezone('UTC', window_start))) AS hour_start,
        count(DISTINCT user_id) AS users, sum(tx_count)::BIGINT AS tx_count,
        sum(sum_amount) AS sum_amount, count(*) FILTER (risk_level = 'LOW') AS low_windows,
        count(*) FILTER (risk_level = 'MEDIUM') AS medium_windows,
        count(*) FILTER (risk_level = 'HIGH') AS high_windows,
        count(*) FILTER (risk_level NOT IN ('LOW', 'MEDIUM', 'HIGH')) AS other_windows,
        coalesce(sum(sum_amount) FILTER (risk_level IN ('MEDIUM', 'HIGH')), 0) AS alert_amount
    FROM stored_scores
    GROUP BY hour_start
)
SELECT *, sum(medium_windows + high_windows) OVER (
    ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING
)::BIGINT AS alerts_24h
FROM hours
