SELECT * FROM stored_scores WHERE risk_level IN ('MEDIUM', 'HIGH')
