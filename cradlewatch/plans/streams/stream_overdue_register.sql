SELECT babyid, milestone, obs_id, agedays - due_day AS days_overdue
FROM latest_visits
JOIN (VALUES ('mr1', 270), ('mr2', 450)) AS milestones (milestone, due_day) ON agedays > due_day
WHERE immunizationsdone IS DISTINCT FROM 'Yes'
