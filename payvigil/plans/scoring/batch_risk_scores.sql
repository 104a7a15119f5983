WITH used AS {{usable_payments}}
SELECT * FROM {{scores_against_own_mean of used}}
