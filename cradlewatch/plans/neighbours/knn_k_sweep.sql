WITH voters AS (
    SELECT
        own.case_id,
        own.label,
        other.label AS vote,
        row_number() OVER (
            PARTITION BY own.case_id
            ORDER BY list_distance(own.features, other.features), other.case_id
        ) AS place
    FROM usable_cases AS own
    JOIN usable_cases AS other ON own.case_id <> other.case_id
    WHERE own.label IS NOT NULL AND other.label IS NOT NULL
    QUALIFY place <= 15
), predicted AS (
    SELECT k, label, vote AS prediction
    FROM voters
    JOIN range(1, 16, 2) AS sizes (k) ON place <= k
    GROUP BY k, case_id, label, vote
    QUALIFY row_number() OVER (PARTITION BY k, case_id ORDER BY count(*) DESC, vote) = 1
), classes AS (
    SELECT k, count(*) AS mentions, count(*) FILTER (label = prediction) AS hits
    FROM (SELECT *, unnest([label, prediction]) AS class FROM predicted)
    GROUP BY k, class
)
SELECT
    k::INTEGER AS k,
    (sum(mentions) // 2)::BIGINT AS n,
    sum(hits) / sum(mentions) AS accuracy,
    avg(hits / mentions) AS macro_f1
FROM classes
GROUP BY k
