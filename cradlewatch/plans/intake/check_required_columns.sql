SELECT
    file_id,
    len(names)::INTEGER AS n_columns,
    len([name FOR name IN names IF NOT list_contains(required, name)])::INTEGER AS n_extra,
    coalesce(array_to_string(absent, ','), '') AS absent_fields,
    len(absent) = 0 AS accepted
FROM upload_headers
