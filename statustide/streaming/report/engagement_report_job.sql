SELECT window_start, window_end, lang,
       round_even(1000 * sum(word_length) / count(*), 0) / 1000 AS average_word,
       round_even(1000 * sum(character_length) / count(*), 0) / 1000 AS average_character,
       count(status_id) AS count_tweet,
       round_even(100 * sum(friends_count) / count(friends_count), 0) / 100 AS average_friends,
       round_even(100 * sum(statuses_count) / count(statuses_count), 0) / 100 AS average_status,
       sum((favorite_count >= 50)::INTEGER)::BIGINT AS positive_tweet,
       sum((retweet_count >= 100)::INTEGER)::BIGINT AS viral_tweet,
       sum((followers_count >= 3000)::INTEGER)::BIGINT AS influenced_tweet,
       sum(verified::INTEGER)::BIGINT AS verified_tweet,
       sum(retweet::INTEGER)::BIGINT AS retweet,
       sum((NOT retweet)::INTEGER)::BIGINT AS personal_tweet,
       window_start::DATE AS date, language_name AS language, parts_of_day
FROM topic_statuses LEFT JOIN language_names USING (lang) JOIN day_parts ON hour_of_day = hour(window_start)
WHERE event_time >= TIMESTAMP '1970-01-01'
  AND window_end <= (SELECT max(event_time) - INTERVAL 1 HOUR FROM topic_statuses)
GROUP BY window_start, window_end, lang, language_name, parts_of_day
