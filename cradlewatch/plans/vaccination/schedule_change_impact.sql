SELECT
    age_group,
    count(*) AS visits,
    count(*) FILTER (draft.n > due_vaccines_count) AS more_due,
    count(*) FILTER (draft.n < due_vaccines_count) AS fewer_due,
    sum(past_due_vaccines_count)::BIGINT AS past_due_now,
    sum(CASE immunizationsdone WHEN 'Yes' THEN 0 WHEN 'No' THEN draft.n
        ELSE draft.n // 2 + if(draft.n % 4 = 3, 1, 0) END)::BIGINT AS past_due_draft
FROM prepared, LATERAL (SELECT count(*) AS n FROM draft_doses WHERE in_days <= agedays) AS draft
GROUP BY age_group
