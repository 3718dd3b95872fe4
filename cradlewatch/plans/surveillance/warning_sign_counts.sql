SELECT
    ['both', 'age_group', 'feedingtype', 'total'][grouping(age_group, feedingtype) + 1]
        AS breakdown,
    age_group,
    feedingtype,
    count(*) AS visits,
    sum(fever_flag)::BIGINT AS fever,
    sum(oxygen_low_flag)::BIGINT AS oxygen_low,
    sum(tachycardia_flag)::BIGINT AS tachycardia,
    sum(tachypnea_flag)::BIGINT AS tachypnea,
    sum(greatest(fever_flag, oxygen_low_flag, tachycardia_flag, tachypnea_flag))::BIGINT AS any_sign
FROM prepared
GROUP BY CUBE (age_group, feedingtype)
HAVING count(*) > 0
