SELECT
    flag,
    count(*) FILTER (raised = 1) AS n_flagged,
    count(*) FILTER (raised = 1 AND risklevel = 'High') AS high_flagged,
    count(*) FILTER (raised = 0) AS n_unflagged,
    count(*) FILTER (raised = 0 AND risklevel = 'High') AS high_unflagged,
    (high_flagged / nullif(n_flagged, 0)) / (nullif(high_unflagged, 0) / n_unflagged)
        AS relative_risk
FROM prepared UNPIVOT (raised FOR flag IN (
    low_birth_weight, premature, fever_flag, oxygen_low_flag, tachycardia_flag, tachypnea_flag,
    mr1_overdue, mr2_overdue
))
WHERE risklevel IN ('Low', 'Medium', 'High')
GROUP BY flag
