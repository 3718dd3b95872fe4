SELECT
    babyid, visits, obs_id, agedays, weightkg, lengthcm, immunizationsdone, risklevel,
    past_due_vaccines_count AS past_due_doses
FROM latest_visits
JOIN (SELECT babyid, count(*) AS visits FROM visits GROUP BY babyid) USING (babyid)
