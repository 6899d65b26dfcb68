SELECT window_start, window_end, lang, hashtag, count(hashtag) AS count_hashtag
FROM topic_statuses, unnest(hashtags) uses(hashtag)
GROUP BY window_start, window_end, lang, hashtag
