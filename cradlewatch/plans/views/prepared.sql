-- Visits with their derived columns.
SELECT
    visit.*,
    agedays / 30.4375 AS age_months,
    weightkg / pow(nullif(lengthcm, 0) / 100, 2) AS bmi_like,
    if(birthweightkg < 2.5, 1, 0) AS low_birth_weight,
    if(gestationalageweeks < 37, 1, 0) AS premature,
    if(temperature >= 37.5, 1, 0) AS fever_flag,
    if(oxygensaturation < 95, 1, 0) AS oxygen_low_flag,
    if(heartratebpm > if(agedays <= 30, 180, if(agedays <= 365, 170, 160)), 1, 0)
        AS tachycardia_flag,
    if(respiratoryratebpm > if(agedays <= 30, 60, if(agedays <= 365, 50, 40)), 1, 0)
        AS tachypnea_flag,
    CASE
        WHEN agedays <= 28 THEN 'Neonate'
        WHEN agedays <= 365 THEN 'Infant'
        WHEN agedays <= 1095 THEN 'Toddler'
        ELSE 'Preschool'
    END AS age_group,
    due.n AS due_vaccines_count,
    CASE immunizationsdone WHEN 'Yes' THEN 0 WHEN 'No' THEN due.n
        ELSE due.n // 2 + if(due.n % 4 = 3, 1, 0) END AS past_due_vaccines_count,
    if(agedays >= 270, 1, 0) AS mr1_due,
    if(agedays >= 450, 1, 0) AS mr2_due,
    if(agedays > 270 AND immunizationsdone IS DISTINCT FROM 'Yes', 1, 0) AS mr1_overdue,
    if(agedays > 450 AND immunizationsdone IS DISTINCT FROM 'Yes', 1, 0) AS mr2_overdue
FROM visits AS visit,
    LATERAL (SELECT count(*)::INTEGER AS n FROM doses WHERE in_days <= visit.agedays) AS due
