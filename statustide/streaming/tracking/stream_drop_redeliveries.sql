SELECT msg_partition, msg_offset, status_id AS id, created_at, lang, favorite_count
FROM topic_statuses
QUALIFY status_id IS NULL OR row_number() OVER (PARTITION BY status_id ORDER BY msg_time, msg_partition, msg_offset) = 1
