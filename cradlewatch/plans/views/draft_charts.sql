-- The rows of the draft growth charts.
SELECT
    file_name, gender, measure,
    v[1] AS x, v[2] AS l, v[3] AS m, v[4] AS s, v[5] AS p2, v[6] AS p5, v[7] AS p10, v[8] AS p25,
    v[9] AS p50, v[10] AS p75, v[11] AS p90, v[12] AS p95, v[13] AS p98
FROM (
    SELECT *, try_cast(fields AS DOUBLE[]) AS v
    FROM csv_records
    WHERE kind = 'growth' AND record_no > 0
)
