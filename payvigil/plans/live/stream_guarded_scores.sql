WITH payment_messages AS (FROM misdated_messages),
used AS (FROM {{accepted_messages}} WHERE event_time <= received_at + INTERVAL 2 MINUTE)
SELECT * FROM {{scores_of_daily_stream of used}}
