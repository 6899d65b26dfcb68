-- The first valid capture of each archived status.
SELECT * FROM archive_statuses
WHERE status_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY capture_id) = 1
