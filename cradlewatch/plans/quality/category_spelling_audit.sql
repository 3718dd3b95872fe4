SELECT
    field,
    spelling,
    count(*) AS n,
    count(*) / (SELECT count(*) FROM observations) AS share,
    coalesce(CASE field
        WHEN 'gender' THEN spelling IN ('Male', 'Female')
        WHEN 'feedingtype' THEN spelling IN ('Breastfed', 'Formula', 'Mixed')
        WHEN 'immunizationsdone' THEN spelling IN ('Yes', 'Partial', 'No')
        WHEN 'reflexesnormal' THEN spelling IN ('Yes', 'No')
        WHEN 'risklevel' THEN spelling IN ('Low', 'Medium', 'High')
    END, false) AS recognised
FROM cells UNPIVOT INCLUDE NULLS (
    spelling FOR field IN (gender, feedingtype, immunizationsdone, reflexesnormal, risklevel)
)
GROUP BY field, spelling
