-- Observations with every missing cell as null.
SELECT
    obs_id,
    babyid,
    CASE WHEN COLUMNS(* EXCLUDE (obs_id, babyid, received_at)) NOT IN (
        '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'nan', 'NaN', '-nan', '-NaN', '<NA>',
        '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ) THEN COLUMNS(* EXCLUDE (obs_id, babyid, received_at)) END,
    received_at
FROM observations
