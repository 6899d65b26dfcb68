WITH authors AS (
    SELECT author_id, count(*) AS statuses, count(DISTINCT event_time::DATE) AS active_days,
           count(*) FILTER (retweet) AS retweets, count(parent_id) AS replies,
           count(*) FILTER (NOT retweet AND retweet_count >= 50) AS viral,
           len(list_distinct(flatten(list(tags)))) AS distinct_hashtags,
           avg(character_length) AS average_character, max(followers_count) AS max_followers
    FROM unique_statuses WHERE author_id IS NOT NULL GROUP BY author_id
), languages AS (
    SELECT author_id, lang AS main_lang FROM unique_statuses WHERE lang IS NOT NULL GROUP BY author_id, lang
    QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY count(*) DESC, lang) = 1
), received AS (
    SELECT mention.id AS author_id, count(DISTINCT status_id) AS mentioned
    FROM unique_statuses posts, unnest(mention_entities) entities(mention)
    WHERE mention.id IS DISTINCT FROM posts.author_id
    GROUP BY mention.id
)
SELECT author_id, statuses, active_days, retweets, replies, viral, distinct_hashtags, main_lang, average_character,
       max_followers, coalesce(mentioned, 0) AS mentioned
FROM authors LEFT JOIN languages USING (author_id) LEFT JOIN received USING (author_id)
