SELECT
    date AS visit_date,
    count(*) AS visits,
    sum(fever_flag)::BIGINT AS fever,
    sum(oxygen_low_flag)::BIGINT AS oxygen_low,
    sum(tachycardia_flag)::BIGINT AS tachycardia,
    sum(tachypnea_flag)::BIGINT AS tachypnea
FROM prepared
WHERE date IS NOT NULL
GROUP BY date
