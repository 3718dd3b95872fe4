-- The postnatal entries of the draft schedule.
SELECT try_cast(fields[list_position(header, 'In_days')] AS DOUBLE) AS in_days
FROM csv_records
WHERE kind = 'schedule' AND in_days >= 0 AND isfinite(in_days)
