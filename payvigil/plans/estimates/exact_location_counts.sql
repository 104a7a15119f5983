-- The true values behind the estimated countries per user.
SELECT user_id, total_transactions, distinct_locations FROM {{exact_profiles of payments}}
