SELECT * EXCLUDE (received_at)
FROM upload_cells
