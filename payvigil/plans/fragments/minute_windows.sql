SELECT user_id, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
    count(*) AS tx_count, sum(amount) AS sum_amount, avg(amount) AS avg_amount
FROM {input}
GROUP BY user_id, window_start
