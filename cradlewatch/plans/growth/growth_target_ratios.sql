SELECT
    obs_id,
    if(boy, 3.3 + 6.5 * early + 8.7 * late, 3.2 + 6.0 * early + 8.8 * late) AS target_weight,
    if(boy, 50 + 25 * early + 35 * late, 49.5 + 23.5 * early + 36 * late) AS target_length,
    if(boy, 35 + 15 * age / 5, 34.5 + 14.5 * age / 5) AS target_head,
    weightkg / target_weight AS weight_ratio,
    lengthcm / target_length AS length_ratio,
    headcircumferencecm / target_head AS head_ratio
FROM (
    SELECT
        *,
        gender = 'Male' AS boy,
        least(greatest(agedays / 365.25, 0), 5) AS age,
        least(age, 1) AS early,
        greatest(age - 1, 0) / 4 AS late
    FROM visits
)
