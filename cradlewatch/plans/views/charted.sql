-- The observations that the growth charts apply to.
SELECT *, least(greatest(trunc(agedays / 30.4375), 0), 24)::INTEGER AS month_no
FROM typed
WHERE agedays <= 730 AND gender IN ('Male', 'Female')
