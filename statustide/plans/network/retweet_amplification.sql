WITH retweeters AS (
    SELECT lower(regexp_extract(text, '^RT @(\w+):', 1)) AS retweeted, author_id, count(*) AS times,
           max(followers_count) AS followers
    FROM unique_statuses
    WHERE retweet AND author_id IS NOT NULL AND retweeted <> ''
    GROUP BY ALL
)
SELECT retweeted AS screen_name, sum(times)::BIGINT AS retweets, count(*) AS retweeters,
       coalesce(sum(followers), 0)::BIGINT AS audience, max(times) / sum(times) AS top_retweeter_share
FROM retweeters
GROUP BY retweeted
