SELECT * FROM stored_scores WHERE user_id IN (SELECT user_id FROM watched_users)
