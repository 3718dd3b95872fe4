WITH classes AS (
    SELECT
        date_trunc('month', scored_on)::DATE AS month_start,
        model,
        count(*) AS mentions,
        count(*) FILTER (label = prediction) AS hits
    FROM (SELECT *, unnest([label, prediction]) AS class FROM verdicts)
    GROUP BY month_start, model, class
), scores AS (
    SELECT month_start, model, (sum(mentions) // 2)::BIGINT AS n, avg(hits / mentions) AS macro_f1
    FROM classes
    GROUP BY month_start, model
)
SELECT
    scores.*,
    (count(*) OVER (PARTITION BY month_start))::INTEGER AS n_models,
    lead(model) OVER ranking AS runner_up
FROM scores
LEFT JOIN screening_models USING (model)
WINDOW ranking AS (
    PARTITION BY month_start ORDER BY round(macro_f1, 12) DESC, declared_order NULLS LAST, model
)
QUALIFY row_number() OVER ranking = 1
