WITH RECURSIVE threads AS (
    SELECT status_id, status_id AS root_id, 0 AS depth, parent_id IS NOT NULL AS broken
    FROM unique_statuses
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT status_id FROM unique_statuses)
    UNION ALL
    SELECT reply.status_id, root_id, depth + 1, broken
    FROM threads JOIN unique_statuses reply ON reply.parent_id = threads.status_id
)
SELECT status_id, root_id, depth, nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS thread_size, broken
FROM unique_statuses LEFT JOIN threads USING (status_id)
