SELECT
    gender,
    measure,
    count(*) AS n_rows,
    count(*) FILTER (reading < p2 OR reading > p98) AS n_out_of_range,
    count(*) - count(p50) AS n_unmatched,
    avg(reading) AS mean_value,
    avg(p50) AS mean_median
FROM charted_readings
WHERE routine
GROUP BY gender, measure
