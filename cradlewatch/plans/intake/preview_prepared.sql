SELECT * EXCLUDE (received_at), count(*) OVER () AS total_rows
FROM prepared
ORDER BY obs_id
LIMIT 5
