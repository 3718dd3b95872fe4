SELECT
    obs_id, babyid, measure, reading,
    if(reading < p2, 'low', 'high') AS side,
    if(reading < p2, p2, p98) AS bound
FROM charted_readings
WHERE routine AND (reading < p2 OR reading > p98)
