WITH early AS (
    SELECT
        babyid,
        if(past_due_vaccines_count > 0 OR immunizationsdone IN ('No', 'Partial'), 1, 0) AS forecast
    FROM prepared
    WHERE agedays <= 450
    QUALIFY row_number() OVER (PARTITION BY babyid ORDER BY agedays DESC, obs_id DESC) = 1
), late AS (
    SELECT babyid, if(immunizationsdone = 'Yes', 0, 1) AS outcome
    FROM prepared
    WHERE agedays > 450
    QUALIFY row_number() OVER (PARTITION BY babyid ORDER BY agedays, obs_id) = 1
)
SELECT
    forecast,
    outcome,
    count(*) AS children,
    count(*) / sum(count(*)) OVER (PARTITION BY forecast) AS share
FROM early
JOIN late USING (babyid)
GROUP BY forecast, outcome
