WITH classes AS (
    SELECT
        model,
        count(*) FILTER (label = prediction) AS tp,
        count(*) FILTER (label <> class) AS fp,
        count(*) FILTER (prediction <> class) AS fn
    FROM (SELECT *, unnest(list_distinct([label, prediction])) AS class FROM verdicts)
    GROUP BY model, class
), scores AS (
    SELECT
        model,
        sum(tp + fn)::BIGINT AS n,
        sum(tp) / n AS accuracy,
        avg(2 * tp / (2 * tp + fp + fn)) AS macro_f1,
        avg(tp / greatest(tp + fp, 1)) AS precision_macro,
        avg(tp / greatest(tp + fn, 1)) AS recall_macro
    FROM classes
    GROUP BY model
)
SELECT
    scores.*,
    (row_number() OVER (
        ORDER BY round(macro_f1, 12) DESC, declared_order NULLS LAST, model
    ))::INTEGER AS place,
    place = 1 AS is_best
FROM scores
LEFT JOIN screening_models USING (model)
