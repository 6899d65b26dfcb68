WITH posts AS (
    SELECT event_time::DATE AS day, author_id, retweet,
           replace(CASE WHEN source LIKE '<a %</a>' THEN source[instr(source, '>') + 1:-5] ELSE source END,
                   '&amp;', '&') AS app
    FROM archive_statuses
)
SELECT day, app, count(*) AS statuses, count(DISTINCT author_id) AS authors, count(*) FILTER (retweet) AS retweets,
       count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM posts
GROUP BY day, app
