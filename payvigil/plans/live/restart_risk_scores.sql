WITH used AS {{accepted_messages}}
SELECT * FROM {{scores_of_daily_stream of used}}
