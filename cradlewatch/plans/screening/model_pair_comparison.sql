SELECT
    a.model AS model_a,
    b.model AS model_b,
    count(*) AS n_shared,
    count(*) FILTER (a.prediction = b.prediction) AS n_agree,
    count(*) FILTER (a.prediction = a.label AND b.prediction = b.label) AS both_right,
    count(*) FILTER (a.prediction = a.label AND b.prediction <> b.label) AS only_a_right,
    count(*) FILTER (a.prediction <> a.label AND b.prediction = b.label) AS only_b_right,
    count(*) FILTER (a.prediction <> a.label AND b.prediction <> b.label) AS both_wrong
FROM verdicts AS a
JOIN verdicts AS b ON a.obs_id = b.obs_id AND a.model < b.model
GROUP BY model_a, model_b
