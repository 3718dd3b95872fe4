-- Each child's latest visit.
SELECT *
FROM prepared
QUALIFY row_number() OVER (PARTITION BY babyid ORDER BY agedays DESC, obs_id DESC) = 1
