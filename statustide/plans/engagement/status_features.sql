SELECT capture_id, status_id, word_length, character_length,
       (favorite_count >= 10)::INTEGER AS positive_live, (favorite_count >= 50)::INTEGER AS positive_report,
       (retweet_count >= 50)::INTEGER AS viral_live, (retweet_count >= 100)::INTEGER AS viral_report,
       (followers_count >= 3000)::INTEGER AS influenced, verified::INTEGER AS verified,
       retweet::INTEGER AS is_retweet, (NOT retweet)::INTEGER AS is_personal
FROM archive_statuses
