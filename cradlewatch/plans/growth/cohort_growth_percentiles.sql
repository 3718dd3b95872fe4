SELECT
    gender,
    measure,
    month_no,
    count(*) AS n,
    quantile_cont(reading, 0.023) AS p2,
    quantile_cont(reading, 0.5) AS p50,
    quantile_cont(reading, 0.977) AS p98,
    max(r.p50) AS standard_p50
FROM charted_readings AS r
WHERE reading IS NOT NULL
GROUP BY gender, measure, month_no
