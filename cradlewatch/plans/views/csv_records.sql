-- Every record of every CSV body, as a list of fields. The header is record 0.
SELECT *, first(fields) OVER (PARTITION BY file_id, file_name ORDER BY record_no) AS header
FROM (
    SELECT
        * EXCLUDE (record),
        [
            if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1)
        ] AS fields
    FROM (
        SELECT
            * EXCLUDE (records),
            unnest(records) AS record,
            generate_subscripts(records, 1)::INTEGER - 1 AS record_no
        FROM (
            SELECT
                * EXCLUDE (body),
                regexp_extract_all(ltrim(body, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS records
            FROM (FROM upload_files UNION ALL BY NAME FROM edition_files)
        )
    )
)
