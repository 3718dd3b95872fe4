SELECT
    obs_id,
    raw.babyid,
    concat_ws(',',
        if(raw.babyid IS NULL, 'babyid', NULL),
        if(raw.gender IS NULL, 'gender', NULL),
        if(raw.agedays IS NULL, 'agedays', NULL),
        if(raw.weightkg IS NULL, 'weightkg', NULL),
        if(raw.lengthcm IS NULL, 'lengthcm', NULL),
        if(raw.apgarscore IS NULL, 'apgarscore', NULL)
    ) AS missing_fields,
    concat_ws(',',
        if(raw.agedays IS NOT NULL AND typed.agedays IS NULL, 'agedays', NULL),
        if(raw.weightkg IS NOT NULL AND typed.weightkg IS NULL, 'weightkg', NULL),
        if(raw.lengthcm IS NOT NULL AND typed.lengthcm IS NULL, 'lengthcm', NULL),
        if(raw.apgarscore IS NOT NULL AND typed.apgarscore IS NULL, 'apgarscore', NULL)
    ) AS unreadable_fields
FROM cells AS raw
JOIN typed USING (obs_id)
ANTI JOIN visits USING (obs_id)
