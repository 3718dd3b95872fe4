SELECT
    obs_id,
    babyid,
    lag(obs_id) OVER history AS previous_obs_id,
    lag(channel) OVER history AS previous_channel,
    channel,
    agedays - lag(agedays) OVER history AS days_between
FROM (
    SELECT
        visit.*,
        len([p FOR p IN [p2, p5, p10, p25, p50, p75, p90, p95, p98] IF p <= weightkg])::INTEGER
            AS channel
    FROM visits AS visit
    JOIN growth_standards AS chart
        ON chart.gender = visit.gender
        AND measure = 'weight_for_age'
        AND x = greatest(trunc(agedays / 30.4375), 0)
    WHERE agedays <= 730
)
WINDOW history AS (PARTITION BY babyid ORDER BY agedays, obs_id)
QUALIFY previous_channel - channel >= 2
