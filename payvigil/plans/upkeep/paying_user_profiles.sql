-- The overwritten profile table, but for the time of writing.
WITH used AS {{usable_payments}}
SELECT * FROM {{exact_profiles of used}}
