-- Their three readings, null or not, each with its chart row if there is one.
SELECT
    r.*,
    chart.* EXCLUDE (gender, measure, x),
    (r.gender, r.measure) IN (('Male', 'weight_for_age'), ('Female', 'length_for_age')) AS routine
FROM (
    SELECT
        obs_id, babyid, gender, month_no,
        unnest(['weight_for_age', 'length_for_age', 'head_for_age']) AS measure,
        unnest([weightkg, lengthcm, headcircumferencecm]) AS reading
    FROM charted
) AS r
LEFT JOIN growth_standards AS chart
    ON chart.gender = r.gender AND chart.measure = r.measure AND chart.x = r.month_no
