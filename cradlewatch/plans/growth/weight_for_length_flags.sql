SELECT
    obs_id,
    floor(lengthcm * 2 + 0.5) / 2 AS chart_length,
    weightkg,
    p2,
    p98,
    CASE
        WHEN p2 IS NULL THEN 'unmatched'
        WHEN weightkg < p2 THEN 'low'
        WHEN weightkg > p98 THEN 'high'
        ELSE 'within'
    END AS band
FROM charted
LEFT JOIN growth_standards AS chart
    ON chart.gender = charted.gender
    AND measure = 'weight_for_length'
    AND x = floor(lengthcm * 2 + 0.5) / 2
WHERE weightkg IS NOT NULL AND lengthcm IS NOT NULL
