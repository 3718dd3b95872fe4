SELECT
    date_trunc('month', date)::DATE AS month_start,
    milestone,
    count(DISTINCT babyid) FILTER (agedays >= due_day) AS children_due,
    count(DISTINCT babyid) FILTER (agedays > due_day AND immunizationsdone IS DISTINCT FROM 'Yes')
        AS children_overdue,
    children_overdue / nullif(children_due, 0) AS overdue_share
FROM (SELECT *, unnest(['mr1', 'mr2']) AS milestone, unnest([270, 450]) AS due_day FROM visits)
WHERE date IS NOT NULL
GROUP BY month_start, milestone
