SELECT profile, lang, language_name AS language, count(*) AS statuses,
       sum(word_length)::BIGINT AS words, sum(character_length)::BIGINT AS characters,
       sum((favorite_count >= least_favorites)::INTEGER)::BIGINT AS positive,
       sum((retweet_count >= least_retweets)::INTEGER)::BIGINT AS viral,
       sum((followers_count >= 3000)::INTEGER)::BIGINT AS influenced,
       sum(verified::INTEGER)::BIGINT AS verified, sum(retweet::INTEGER)::BIGINT AS retweets,
       sum((NOT retweet)::INTEGER)::BIGINT AS personal, max(created_at) // 1000 AS last_second
FROM archive_statuses LEFT JOIN language_names USING (lang),
     (VALUES ('live', 10, 50), ('report', 50, 100)) profiles(profile, least_favorites, least_retweets)
GROUP BY profile, lang, language_name
