WITH originals AS (SELECT * FROM archive_statuses WHERE NOT retweet)
SELECT hashtag, count(*) AS statuses, median(favorite_count::DOUBLE) AS median_favorites,
       avg((favorite_count >= 10)::INTEGER) AS positive_rate, avg((retweet_count >= 50)::INTEGER) AS viral_rate,
       viral_rate / nullif((SELECT avg((retweet_count >= 50)::INTEGER) FROM originals), 0) AS viral_lift
FROM originals, unnest(tags) uses(hashtag)
GROUP BY hashtag
