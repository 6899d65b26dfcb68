SELECT hashtag, count(*) AS statuses, min(created_at) AS first_at,
       first(author_id ORDER BY created_at, msg_partition, msg_offset) AS first_user_id
FROM (SELECT *, unnest(tags) AS hashtag FROM topic_statuses)
ANTI JOIN (SELECT unnest(hashtags).text AS hashtag FROM status_archive) USING (hashtag)
GROUP BY hashtag
