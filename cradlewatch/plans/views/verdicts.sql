-- Each log row with a label and a prediction, once.
SELECT DISTINCT obs_id, model, label, prediction, (scored_at AT TIME ZONE 'UTC')::DATE AS scored_on
FROM screening_log
WHERE label IS NOT NULL AND prediction IS NOT NULL
