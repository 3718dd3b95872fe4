SELECT
    file_name,
    record_no,
    try_cast(fields[1] AS BIGINT) AS id,
    nullif(fields[2], '') AS age,
    try_cast(fields[3] AS DOUBLE) AS in_days,
    nullif(fields[4], '') AS vaccine,
    try_cast(fields[5] AS INTEGER) AS dose,
    nullif(fields[6], '') AS notes,
    coalesce(in_days >= 0, false) AS postnatal
FROM csv_records
WHERE kind = 'schedule' AND record_no > 0
