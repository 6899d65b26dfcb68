SELECT author_id AS user_id, screen_name, location, followers_count, friends_count, statuses_count, verified,
       created_at AS as_of
FROM topic_statuses
WHERE author_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY created_at DESC, msg_partition DESC, msg_offset DESC) = 1
