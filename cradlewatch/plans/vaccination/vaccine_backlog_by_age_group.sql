SELECT
    age_group,
    count(*) AS visits,
    count(DISTINCT babyid) AS children,
    count(*) FILTER (past_due_vaccines_count > 0) AS behind,
    sum(past_due_vaccines_count)::BIGINT AS past_due_doses,
    sum(mr1_overdue)::BIGINT AS mr1_overdue,
    count(*) FILTER (past_due_vaccines_count > 0 AND fever_flag + oxygen_low_flag > 0)
        AS behind_with_warning
FROM prepared
GROUP BY age_group
