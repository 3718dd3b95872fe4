SELECT
    obs_id,
    month_no,
    max(z) FILTER (measure = 'weight_for_age') AS weight_z,
    max(z) FILTER (measure = 'length_for_age') AS length_z,
    max(z) FILTER (measure = 'head_for_age') AS head_z
FROM (
    SELECT
        *,
        CASE WHEN reading > 0 AND m > 0 AND s > 0
            THEN if(l = 0, ln(reading / m) / s, (pow(reading / m, l) - 1) / (l * s)) END AS z
    FROM charted_readings
)
GROUP BY obs_id, month_no
