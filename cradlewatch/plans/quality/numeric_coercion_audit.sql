WITH raw AS (
    FROM cells UNPIVOT INCLUDE NULLS (cell FOR field IN (
        COLUMNS('(weeks|kg|cm|days?|temperature|bpm|saturation|count|mgdl|score)$')
    ))
), numbers AS (
    FROM typed UNPIVOT INCLUDE NULLS (number FOR field IN (
        COLUMNS('(weeks|kg|cm|days?|temperature|bpm|saturation|count|mgdl|score)$')
    ))
)
SELECT
    field,
    count(*) - count(cell) AS n_missing,
    count(cell) - count(number) AS n_unreadable,
    count(number) AS n_numeric,
    min(number) AS min_value,
    max(number) AS max_value,
    avg(number) AS mean_value
FROM raw
JOIN numbers USING (obs_id, field)
GROUP BY field
