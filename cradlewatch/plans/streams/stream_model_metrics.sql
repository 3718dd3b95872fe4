WITH classes AS (
    SELECT
        model,
        date_trunc('week', scored_on)::DATE AS week_start,
        count(*) AS mentions,
        count(*) FILTER (label = prediction) AS hits
    FROM (SELECT *, unnest([label, prediction]) AS class FROM verdicts)
    GROUP BY model, week_start, class
)
SELECT
    model,
    week_start,
    (sum(mentions) // 2)::BIGINT AS n,
    sum(hits) / sum(mentions) AS accuracy,
    avg(hits / mentions) AS macro_f1
FROM classes
GROUP BY model, week_start
