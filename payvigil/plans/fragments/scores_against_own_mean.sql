-- The input holds usable payments.
WITH means AS (SELECT user_id, avg(amount) AS baseline_amount FROM {input} GROUP BY user_id),
based AS (SELECT * FROM {{minute_windows}} JOIN means USING (user_id))
SELECT * EXCLUDE (baseline_amount) FROM {{standard_scores of based}}
