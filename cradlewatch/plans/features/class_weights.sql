SELECT
    obs_id,
    label,
    count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label))
        AS weight
FROM health_candidates
WHERE label IS NOT NULL
