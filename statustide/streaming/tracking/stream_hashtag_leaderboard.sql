SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, hashtag)::INTEGER AS rank,
       hashtag, count(*) AS statuses
FROM topic_statuses, unnest(tags) uses(hashtag)
GROUP BY lang, hashtag
QUALIFY rank <= 20
