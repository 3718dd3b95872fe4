-- The typed observations that have all critical fields.
SELECT *
FROM typed
WHERE COLUMNS(['babyid', 'gender', 'agedays', 'weightkg', 'lengthcm', 'apgarscore']) IS NOT NULL
