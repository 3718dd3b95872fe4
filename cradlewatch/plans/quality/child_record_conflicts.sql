SELECT
    babyid,
    count(*) AS visits,
    count(DISTINCT gender) AS n_genders,
    count(DISTINCT birthweightkg) AS n_birth_weights,
    count(DISTINCT birth_date) AS n_birth_dates,
    min(birth_date) AS first_birth_date,
    max(birth_date) AS last_birth_date
FROM (
    SELECT
        *,
        CASE WHEN floor(agedays) BETWEEN date - DATE '9999-12-31' AND date - DATE '0001-01-01'
            THEN date - floor(agedays)::INTEGER END AS birth_date
    FROM visits
)
GROUP BY babyid
HAVING n_genders > 1 OR n_birth_weights > 1 OR n_birth_dates > 1
