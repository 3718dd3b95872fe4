SELECT
    coalesce(strftime(date, '%Y-%m'), 'undated') AS visit_month,
    count(*) AS visits,
    count(DISTINCT babyid) AS children,
    sum(past_due_vaccines_count)::BIGINT AS past_due_doses,
    count(*) FILTER (strftime(received_at AT TIME ZONE 'UTC', '%Y-%m') > strftime(date, '%Y-%m'))
        AS late_rows
FROM prepared
GROUP BY visit_month
