SELECT
    obs_id,
    CASE (immunizationsdone, past_due_vaccines_count > 0)
        WHEN ('Yes', false) THEN 0
        WHEN ('No', true) THEN 2
        ELSE 1
    END AS label,
    agedays, age_months, gestationalageweeks, due_vaccines_count, past_due_vaccines_count,
    premature, low_birth_weight, mr1_due, mr2_due, mr1_overdue, mr2_overdue,
    gender, age_group, immunizationsdone, feedingtype
FROM prepared
WHERE gestationalageweeks IS NOT NULL
