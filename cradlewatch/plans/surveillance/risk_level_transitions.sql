SELECT
    from_level,
    to_level,
    count(*) AS transitions,
    count(DISTINCT babyid) AS children,
    count(*) / sum(count(*)) OVER (PARTITION BY from_level) AS share,
    avg(days_between) AS mean_days
FROM (
    SELECT
        babyid,
        lag(risklevel) OVER history AS from_level,
        risklevel AS to_level,
        agedays - lag(agedays) OVER history AS days_between
    FROM visits
    WHERE risklevel IN ('Low', 'Medium', 'High')
    WINDOW history AS (PARTITION BY babyid ORDER BY agedays, obs_id)
)
WHERE from_level IS NOT NULL
GROUP BY from_level, to_level
