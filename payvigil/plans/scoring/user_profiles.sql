SELECT * EXCLUDE (distinct_locations) FROM {{exact_profiles of payments}}
