SELECT msg_partition, msg_offset, status_id AS id, created_at, event_time, text, source, favorite_count, retweet,
       retweet_count, author_id AS user_id, followers_count, friends_count, statuses_count, verified, hashtags,
       mentions, lang, location
FROM topic_statuses
