SELECT *, n_records - n_refused - n_loaded AS n_incomplete
FROM (
    SELECT
        file.file_id,
        len(absent) = 0 AS accepted,
        count(record_no) AS n_records,
        count(record_no) FILTER (len(absent) > 0 OR len(fields) > len(names)) AS n_refused,
        (SELECT count(*) FROM upload_visits WHERE upload_visits.file_id = file.file_id) AS n_loaded
    FROM upload_headers AS file
    LEFT JOIN csv_records AS record ON record.file_id = file.file_id AND record_no > 0
    GROUP BY file.file_id, accepted
)
