SELECT
    model,
    band,
    array_to_string([
        upper(part[1]) || lower(part[2:])
        FOR part IN regexp_extract_all(replace(model, '_', ' '), '\pL+|\PL+')
    ], '') AS title,
    count(*) FILTER (least(abs(label - prediction), 2) = band) AS n,
    count(*) FILTER (least(abs(label - prediction), 2) = band AND prediction < label) AS n_too_low,
    n / count(*) AS share
FROM (SELECT *, unnest([0, 1, 2]) AS band FROM verdicts)
GROUP BY model, band
