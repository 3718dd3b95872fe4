SELECT
    obs_id,
    babyid,
    count(prediction)::INTEGER AS n_scored,
    (count(*) FILTER (label = 2 AND prediction = 0))::INTEGER AS n_missed,
    string_agg(model, ',' ORDER BY model) FILTER (label = 2 AND prediction = 0) AS missed_by,
    fever_flag + oxygen_low_flag + tachycardia_flag + tachypnea_flag AS warning_signs
FROM (SELECT DISTINCT * FROM screening_log)
JOIN prepared USING (obs_id)
GROUP BY obs_id, babyid, warning_signs
HAVING n_missed > 0
