SELECT * EXCLUDE (received_at)
FROM cells
