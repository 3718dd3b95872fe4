SELECT
    obs_id,
    is_training,
    (
        COLUMNS(* EXCLUDE (obs_id, is_training))
        - avg(COLUMNS(* EXCLUDE (obs_id, is_training))) FILTER (is_training) OVER ()
    ) / coalesce(nullif(
        stddev_pop(COLUMNS(* EXCLUDE (obs_id, is_training))) FILTER (is_training) OVER (), 0
    ), 1)
FROM (
    SELECT * EXCLUDE (
        label, scorable, gender, feedingtype, reflexesnormal, immunizationsdone, age_group
    )
    FROM health_candidates
)
