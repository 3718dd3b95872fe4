WITH classes AS (
    SELECT label, count(*) AS size, sum(count(*)) OVER () AS total, (total + 4) // 5 AS places
    FROM health_candidates
    WHERE is_training
    GROUP BY label
), claims AS (
    SELECT
        *,
        places * size // total AS quota,
        row_number() OVER (ORDER BY places * size % total DESC, label) AS turn
    FROM classes
), training AS (
    SELECT label, (size - quota - if(turn <= places - sum(quota) OVER (), 1, 0))::BIGINT AS n_before
    FROM claims
)
SELECT *, max(n_before) OVER () AS n_after
FROM training
