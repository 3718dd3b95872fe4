SELECT
    date_trunc('month', date)::DATE AS month_start,
    count(*) AS n,
    quantile_cont(delay, 0.5) AS p50_days,
    quantile_cont(delay, 0.9) AS p90_days,
    quantile_cont(delay, 0.99) AS p99_days
FROM (SELECT date, ((received_at AT TIME ZONE 'UTC')::DATE - date)::DOUBLE AS delay FROM visits)
WHERE date IS NOT NULL
GROUP BY month_start
