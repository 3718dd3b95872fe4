WITH daily AS (
    SELECT age_group, date AS visit_date, count(*) AS measured, sum(fever_flag)::BIGINT AS fevers
    FROM prepared
    WHERE date IS NOT NULL AND temperature IS NOT NULL
    GROUP BY age_group, date
)
SELECT
    today.*,
    sum(recent.measured)::BIGINT AS measured_7d,
    sum(recent.fevers)::BIGINT AS fevers_7d,
    sum(recent.fevers) / sum(recent.measured) AS fever_rate_7d
FROM daily AS today
JOIN daily AS recent
    ON recent.age_group = today.age_group AND today.visit_date - recent.visit_date BETWEEN 0 AND 6
GROUP BY ALL
