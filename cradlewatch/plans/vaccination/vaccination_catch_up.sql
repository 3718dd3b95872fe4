WITH history AS (
    SELECT
        babyid,
        agedays,
        immunizationsdone AS status,
        row_number() OVER (PARTITION BY babyid ORDER BY agedays, obs_id) AS visit_no
    FROM visits
), behind AS (
    SELECT babyid, min(visit_no) AS first_no, max(visit_no) AS last_no, min(agedays) AS agedays
    FROM history
    WHERE status IN ('No', 'Partial')
    GROUP BY babyid
)
SELECT
    behind.babyid,
    behind.agedays AS behind_agedays,
    min(later.agedays) AS caught_up_agedays,
    caught_up_agedays - behind_agedays AS days_behind,
    coalesce(last_no > min(later.visit_no), false) AS relapsed
FROM behind
LEFT JOIN history AS later
    ON later.babyid = behind.babyid AND later.status = 'Yes' AND later.visit_no > first_no
GROUP BY behind.babyid, behind.agedays, last_no
