-- The valid statuses of the archive and of the status log together.
SELECT status_id, created_at, event_time, author_id, lang, source, words, favorite_count, retweet_count,
       misdated, believable_at,
       captured_at AT TIME ZONE 'UTC' AS seen_at, false AS is_live
FROM archive_statuses
UNION ALL
SELECT status_id, created_at, event_time, author_id, lang, source, words, favorite_count, retweet_count,
       misdated, believable_at,
       msg_time AT TIME ZONE 'UTC', true
FROM topic_statuses
