WITH classes AS (
    SELECT
        model, age_group, gender, class,
        count(*) FILTER (label = prediction) AS tp,
        count(*) FILTER (label <> class) AS fp,
        count(*) FILTER (prediction <> class) AS fn
    FROM (SELECT *, unnest(list_distinct([label, prediction])) AS class FROM verdicts)
    JOIN prepared USING (obs_id)
    GROUP BY model, age_group, gender, class
)
SELECT
    model, age_group, gender,
    sum(tp + fn)::BIGINT AS n,
    sum(tp) / n AS accuracy,
    avg(2 * tp / (2 * tp + fp + fn)) AS macro_f1,
    max(tp / nullif(tp + fn, 0)) FILTER (class = 2) AS high_recall
FROM classes
GROUP BY model, age_group, gender
