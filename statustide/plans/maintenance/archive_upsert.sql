WITH versions AS (
    SELECT status_id, created_at, text, lang, author_id, favorite_count, retweet_count,
           captured_at AS seen_at, false AS from_topic, 0 AS part, capture_id AS position
    FROM archive_statuses
    UNION ALL
    SELECT status_id, created_at, text, lang, author_id, favorite_count, retweet_count,
           msg_time, true, msg_partition, msg_offset
    FROM topic_statuses
)
SELECT status_id, created_at, text, lang, author_id, favorite_count, retweet_count,
       seen_at AT TIME ZONE 'UTC' AS seen_at,
       CASE WHEN bool_and(from_topic) OVER (PARTITION BY status_id) THEN 'inserted'
            WHEN from_topic THEN 'updated' ELSE 'kept' END AS action
FROM versions
WHERE status_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY status_id
                           ORDER BY versions.seen_at DESC, from_topic DESC, part DESC, position DESC) = 1
