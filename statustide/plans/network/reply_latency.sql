WITH answers AS (
    SELECT parent.status_id, parent.author_id, reply.author_id AS replier_id,
           CASE WHEN reply.created_at >= parent.created_at THEN reply.created_at - parent.created_at END AS delay
    FROM unique_statuses reply
    JOIN unique_statuses parent ON reply.parent_id = parent.status_id AND reply.status_id <> parent.status_id
    WHERE (reply.author_id = parent.author_id) IS NOT TRUE
)
SELECT status_id, author_id, count(*) AS replies, count(DISTINCT replier_id) AS repliers,
       min(delay) AS first_delay, median(delay::DOUBLE) AS median_delay
FROM answers
GROUP BY status_id, author_id
