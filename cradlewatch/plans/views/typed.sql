-- Observations with numbers and dates read.
SELECT
    obs_id, babyid, gender, feedingtype, immunizationsdone, reflexesnormal, risklevel, received_at,
    CASE WHEN date SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND date >= '0001'
        THEN try_cast(date AS DATE) END AS date,
    CASE WHEN COLUMNS('(weeks|kg|cm|days?|temperature|bpm|saturation|count|mgdl|score)$')
            SIMILAR TO ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
        THEN nullif(nullif(try_cast(
            COLUMNS('(weeks|kg|cm|days?|temperature|bpm|saturation|count|mgdl|score)$') AS DOUBLE
        ), 'inf'), '-inf') END
FROM cells
