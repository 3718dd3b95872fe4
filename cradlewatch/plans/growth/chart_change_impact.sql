SELECT
    gender,
    measure,
    count(*) AS readings,
    count(*) FILTER (outside_now) AS flagged_now,
    count(*) FILTER (outside_draft AND NOT outside_now) AS newly_flagged,
    count(*) FILTER (outside_now AND NOT outside_draft) AS no_longer_flagged
FROM (
    SELECT
        r.gender,
        r.measure,
        coalesce(reading NOT BETWEEN r.p2 AND r.p98, false) AS outside_now,
        coalesce(reading NOT BETWEEN draft.p2 AND draft.p98, false) AS outside_draft
    FROM charted_readings AS r
    LEFT JOIN draft_charts AS draft
        ON draft.gender = r.gender AND draft.measure = r.measure AND draft.x = r.month_no
    WHERE reading IS NOT NULL
)
GROUP BY gender, measure
