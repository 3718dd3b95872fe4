SELECT
    obs_id, measure, month_no, reading, p2, p50, p98,
    coalesce(reading < p2 OR reading > p98, false) AS out_of_range
FROM charted_readings
WHERE reading IS NOT NULL
