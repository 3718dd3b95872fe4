-- The seven labelled cases nearest to each unlabelled one, by brute force.
SELECT
    query.case_id,
    other.case_id AS neighbour_id,
    other.label AS neighbour_label,
    list_distance(query.features, other.features) AS distance,
    (row_number() OVER (PARTITION BY query.case_id ORDER BY distance, other.case_id))::INTEGER
        AS place
FROM usable_cases AS query
JOIN usable_cases AS other ON query.label IS NULL AND other.label IS NOT NULL
QUALIFY place <= 7
