SELECT
    target,
    label,
    count(*) AS n,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY target) AS pct,
    (count(*) OVER (PARTITION BY target))::INTEGER AS n_classes
FROM (
    SELECT
        past_due_vaccines_count > 0 AS late,
        CASE risklevel WHEN 'Low' THEN 0 WHEN 'Medium' THEN 1 WHEN 'High' THEN 2 END AS health,
        if(agedays <= 450 AND (late OR immunizationsdone IN ('No', 'Partial')), 1, 0)
            AS future_overdue,
        if(immunizationsdone = 'Yes', 0, if(immunizationsdone = 'No' AND late, 2, 1)) AS vaccination
    FROM prepared
) UNPIVOT (label FOR target IN (health, future_overdue, vaccination))
GROUP BY target, label
