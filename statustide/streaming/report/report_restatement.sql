WITH arrivals AS (
    SELECT *, (msg_time AT TIME ZONE 'UTC')::DATE AS batch FROM topic_statuses
), judged AS (
    SELECT *, window_end <= greatest(
        TIMESTAMP '1970-01-01',
        (SELECT max(event_time) - INTERVAL 1 HOUR FROM arrivals earlier WHERE earlier.batch < status.batch)) AS late
    FROM arrivals status
), counted AS (
    SELECT window_start, lang, is_recount,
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
           sum((NOT retweet)::INTEGER)::BIGINT AS personal_tweet
    FROM judged, (VALUES (true), (false)) passes(is_recount)
    WHERE is_recount OR NOT late
    GROUP BY window_start, lang, is_recount
), told AS (
    SELECT * EXCLUDE (is_recount) FROM counted WHERE NOT is_recount
), restated AS (
    SELECT * EXCLUDE (is_recount) FROM counted WHERE is_recount EXCEPT SELECT * FROM told
)
SELECT restated.window_start, restated.lang, told.window_start IS NOT NULL AS was_reported,
       restated.count_tweet - coalesce(told.count_tweet, 0) AS missed_count_tweet,
       restated.* EXCLUDE (window_start, lang)
FROM restated
LEFT JOIN told ON told.window_start = restated.window_start AND told.lang IS NOT DISTINCT FROM restated.lang
