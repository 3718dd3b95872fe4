SELECT DISTINCT
    obs_id, model, babyid, agedays,
    (epoch_us(scored_at) - epoch_us(received_at)) // 1000000 AS wait_seconds
FROM screening_log
JOIN visits USING (obs_id)
WHERE prediction = 2 AND scored_at BETWEEN received_at AND received_at + INTERVAL 24 HOURS
