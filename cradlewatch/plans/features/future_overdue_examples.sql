SELECT
    obs_id,
    if(
        agedays <= 450 AND (past_due_vaccines_count > 0 OR immunizationsdone IN ('No', 'Partial')),
        1, 0
    ) AS label,
    agedays, age_months, gestationalageweeks, due_vaccines_count, premature, low_birth_weight,
    gender, age_group, immunizationsdone, feedingtype
FROM prepared
WHERE gestationalageweeks IS NOT NULL
