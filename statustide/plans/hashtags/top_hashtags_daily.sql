WITH dated AS (
    SELECT event_time::DATE AS day, lang, author_id, tags, count(*) OVER (PARTITION BY day, lang) AS total
    FROM archive_statuses
)
SELECT day, lang, row_number() OVER (PARTITION BY day, lang ORDER BY count(*) DESC, hashtag)::INTEGER AS rank,
       hashtag, count(*) AS statuses, count(DISTINCT author_id) AS authors, count(*) / total AS share
FROM dated, unnest(tags) uses(hashtag)
GROUP BY day, lang, hashtag, total
QUALIFY rank <= 10
