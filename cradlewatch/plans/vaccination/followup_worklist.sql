SELECT
    age_group,
    babyid,
    obs_id,
    fever_flag + oxygen_low_flag + tachycardia_flag + tachypnea_flag AS warning_signs,
    past_due_vaccines_count,
    (row_number() OVER (
        PARTITION BY age_group ORDER BY warning_signs DESC, past_due_vaccines_count DESC, babyid
    ))::INTEGER AS place
FROM latest_visits
WHERE past_due_vaccines_count > 0
QUALIFY place <= 100
