-- Every visit's health label and features.
SELECT
    obs_id,
    CASE risklevel WHEN 'Low' THEN 0 WHEN 'Medium' THEN 1 WHEN 'High' THEN 2 END AS label,
    gestationalageweeks, agedays, age_months, birthweightkg, birthlengthcm,
    birthheadcircumferencecm, weightkg, lengthcm, headcircumferencecm, bmi_like, temperature,
    heartratebpm, respiratoryratebpm, oxygensaturation, feedingfrequencyperday, urineoutputcount,
    stoolcount, jaundicelevelmgdl, apgarscore, due_vaccines_count, past_due_vaccines_count,
    low_birth_weight, premature, fever_flag, tachycardia_flag, tachypnea_flag, oxygen_low_flag,
    mr1_due, mr1_overdue, mr2_due, mr2_overdue,
    gender, feedingtype, reflexesnormal, immunizationsdone, age_group,
    gestationalageweeks + birthweightkg + birthlengthcm + birthheadcircumferencecm
        + headcircumferencecm + bmi_like + temperature + heartratebpm + respiratoryratebpm
        + oxygensaturation + feedingfrequencyperday + urineoutputcount + stoolcount
        + jaundicelevelmgdl IS NOT NULL AS scorable,
    scorable AND label IS NOT NULL AS is_training
FROM prepared
