SELECT * EXCLUDE (received_at)
FROM prepared
