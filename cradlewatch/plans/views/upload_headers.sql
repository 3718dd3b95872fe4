-- Each uploaded file's header, and the required fields that it lacks.
SELECT
    file_id,
    coalesce(first_record.fields, []) AS names,
    [
        'babyid', 'name', 'gender', 'gestationalageweeks', 'birthweightkg', 'birthlengthcm',
        'birthheadcircumferencecm', 'date', 'agedays', 'weightkg', 'lengthcm',
        'headcircumferencecm', 'temperature', 'heartratebpm', 'respiratoryratebpm',
        'oxygensaturation', 'feedingtype', 'feedingfrequencyperday', 'urineoutputcount',
        'stoolcount', 'jaundicelevelmgdl', 'apgarscore', 'immunizationsdone', 'reflexesnormal',
        'risklevel'
    ] AS required,
    [name FOR name IN required IF NOT list_contains(names, name)] AS absent
FROM upload_files
LEFT JOIN (FROM csv_records WHERE record_no = 0) AS first_record USING (file_id)
