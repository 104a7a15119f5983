WITH windows AS {{valid_closed_windows}}
SELECT * FROM {{scores_against_stored_profiles of windows}}
