SELECT
    first(obs_id ORDER BY agedays, obs_id) AS first_obs_id,
    babyid,
    count(*) AS visits,
    min(agedays) AS start_agedays,
    max(agedays) AS end_agedays,
    max(temperature) AS max_temperature,
    min(oxygensaturation) AS min_oxygen,
    bool_and(has_next) AS resolved
FROM (
    SELECT
        *,
        coalesce(temperature >= 37.5 OR oxygensaturation < 95, false) AS warns,
        count(*) FILTER (NOT warns) OVER history AS calm_visits,
        lead(obs_id) OVER history IS NOT NULL AS has_next
    FROM visits
    WINDOW history AS (PARTITION BY babyid ORDER BY agedays, obs_id)
)
WHERE warns
GROUP BY babyid, calm_visits
