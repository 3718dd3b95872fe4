WITH scored AS (
    SELECT
        obs_id,
        measure,
        CASE WHEN reading > 0 AND m > 0 AND s > 0
            THEN if(l = 0, ln(reading / m) / s, (pow(reading / m, l) - 1) / (l * s)) END AS z
    FROM charted_readings
), children AS (
    SELECT
        date_trunc('month', date)::DATE AS month_start,
        min(z) FILTER (measure = 'weight_for_age') AS weight_z,
        min(z) FILTER (measure = 'length_for_age') AS length_z
    FROM scored
    JOIN visits USING (obs_id)
    WHERE date IS NOT NULL
    GROUP BY month_start, babyid
)
SELECT
    month_start,
    count(*) AS children,
    count(*) FILTER (weight_z < -2) AS underweight,
    count(*) FILTER (length_z < -2) AS stunted,
    underweight / nullif(count(weight_z), 0) AS underweight_share,
    stunted / nullif(count(length_z), 0) AS stunted_share
FROM children
GROUP BY month_start
