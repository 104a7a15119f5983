WITH used AS {{accepted_messages}}
SELECT scores.*, avg_transaction_amount
FROM {{scores_against_own_mean of used}} scores JOIN {{exact_profiles of used}} USING (user_id)
