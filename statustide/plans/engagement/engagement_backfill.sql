SELECT window_hours, time_bucket(to_hours(window_hours), event_time, TIMESTAMP '1970-01-01') AS window_start,
       window_start + to_hours(window_hours) AS window_end, lang,
       round_even(1000 * sum(word_length) / count(*), 0) / 1000 AS average_word,
       round_even(1000 * sum(character_length) / count(*), 0) / 1000 AS average_character,
       count(status_id) AS count_tweet,
       round_even(100 * sum(friends_count) / count(friends_count), 0) / 100 AS average_friends,
       round_even(100 * sum(statuses_count) / count(statuses_count), 0) / 100 AS average_status,
       sum((favorite_count >= 10)::INTEGER)::BIGINT AS positive_tweet,
       sum((retweet_count >= 50)::INTEGER)::BIGINT AS viral_tweet,
       sum((followers_count >= 3000)::INTEGER)::BIGINT AS influenced_tweet,
       sum(verified::INTEGER)::BIGINT AS verified_tweet,
       sum(retweet::INTEGER)::BIGINT AS retweet,
       sum((NOT retweet)::INTEGER)::BIGINT AS personal_tweet
FROM archive_statuses, (VALUES (1), (24), (168)) sizes(window_hours)
GROUP BY window_hours, window_start, lang
