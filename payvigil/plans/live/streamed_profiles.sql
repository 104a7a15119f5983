-- The profile table built from the messages alone, but for the time of writing.
WITH used AS {{accepted_messages}}
SELECT * FROM {{exact_profiles of used}}
