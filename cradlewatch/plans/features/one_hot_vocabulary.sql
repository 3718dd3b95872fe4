SELECT
    feature || '_' || coalesce(category, 'nan') AS feature_name,
    *,
    CASE WHEN n_training > 0
        THEN count(*) FILTER (n_training > 0) OVER vector_order - 1 END::INTEGER AS slot
FROM (
    SELECT
        feature,
        category,
        count(*) FILTER (is_training) AS n_training,
        count(*) FILTER (NOT is_training) AS n_other
    FROM health_candidates UNPIVOT INCLUDE NULLS (
        category FOR feature IN (gender, feedingtype, reflexesnormal, immunizationsdone, age_group)
    )
    GROUP BY feature, category
)
WINDOW vector_order AS (
    ORDER BY
        list_position(
            ['gender', 'feedingtype', 'reflexesnormal', 'immunizationsdone', 'age_group'], feature
        ),
        category NULLS LAST
)
