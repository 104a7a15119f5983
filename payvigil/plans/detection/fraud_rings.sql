WITH RECURSIVE visits AS (
    SELECT DISTINCT user_id, merchant, date_trunc('minute', event_time) AS minute_start
    FROM payments
    WHERE is_fraud_simulated AND merchant <> ''
),
links AS (
    SELECT a.user_id, b.user_id AS partner, merchant, minute_start
    FROM visits a JOIN visits b USING (merchant, minute_start)
    WHERE a.user_id <> b.user_id
),
reached AS (
    SELECT user_id, user_id AS origin FROM links GROUP BY user_id HAVING user_id < min(partner)
    UNION
    SELECT partner, origin FROM reached JOIN links USING (user_id) WHERE partner > origin
),
rings AS (SELECT user_id, min(origin) AS ring_id FROM reached GROUP BY user_id)
SELECT user_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size,
    count(DISTINCT (merchant, minute_start)) AS shared_minutes
FROM rings JOIN links USING (user_id)
GROUP BY user_id, ring_id
