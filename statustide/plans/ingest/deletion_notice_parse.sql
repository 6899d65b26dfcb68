SELECT status_id,
       first(user_id ORDER BY msg_time, msg_partition, msg_offset) FILTER (user_id IS NOT NULL) AS user_id,
       count(*) AS notices,
       min(msg_time) AT TIME ZONE 'UTC' AS first_notice,
       max(msg_time) AT TIME ZONE 'UTC' AS last_notice
FROM deletion_notices
GROUP BY status_id
