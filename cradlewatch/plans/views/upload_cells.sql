-- The well-formed records of the accepted files, with cells by name.
SELECT
    file_id, record_no, received_at,
    CASE WHEN c[1] SIMILAR TO '[0-9]{1,18}' THEN c[1]::BIGINT END AS babyid,
    c[2] AS name, c[3] AS gender, c[4] AS gestationalageweeks, c[5] AS birthweightkg,
    c[6] AS birthlengthcm, c[7] AS birthheadcircumferencecm, c[8] AS date, c[9] AS agedays,
    c[10] AS weightkg, c[11] AS lengthcm, c[12] AS headcircumferencecm, c[13] AS temperature,
    c[14] AS heartratebpm, c[15] AS respiratoryratebpm, c[16] AS oxygensaturation,
    c[17] AS feedingtype, c[18] AS feedingfrequencyperday, c[19] AS urineoutputcount,
    c[20] AS stoolcount, c[21] AS jaundicelevelmgdl, c[22] AS apgarscore,
    c[23] AS immunizationsdone, c[24] AS reflexesnormal, c[25] AS risklevel
FROM (
    SELECT
        file_id, record_no, received_at,
        [
            CASE WHEN NOT list_contains([
                '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'nan', 'NaN', '-nan', '-NaN',
                '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
            ], cell) THEN cell END
            FOR cell IN [fields[list_position(names, name)] FOR name IN required]
        ] AS c
    FROM csv_records
    JOIN upload_headers USING (file_id)
    WHERE record_no > 0 AND len(absent) = 0 AND len(fields) <= len(names)
)
