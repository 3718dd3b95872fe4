SELECT
    babyid,
    date,
    CASE
        WHEN obs_id IS NOT NULL THEN 'kept'
        WHEN count(obs_id) OVER same_day > 0 THEN 'updated'
        ELSE 'inserted'
    END AS outcome,
    count(*) OVER same_day AS versions,
    obs_id, file_id, record_no, agedays, weightkg, lengthcm, immunizationsdone, risklevel
FROM (FROM visits UNION ALL BY NAME FROM upload_visits)
WHERE date IS NOT NULL
WINDOW same_day AS (PARTITION BY babyid, date)
QUALIFY row_number() OVER (
    same_day
    ORDER BY received_at DESC, obs_id IS NULL DESC, obs_id DESC, file_id DESC, record_no DESC
) = 1
