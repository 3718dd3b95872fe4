SELECT * EXCLUDE (scorable, is_training)
FROM health_candidates
WHERE is_training
