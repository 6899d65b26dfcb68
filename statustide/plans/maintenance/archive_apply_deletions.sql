SELECT capture_id, status_id, author.id AS author_id, created_at, text
FROM status_archive ANTI JOIN deletion_notices USING (status_id)
