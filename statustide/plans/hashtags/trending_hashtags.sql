WITH hours AS (
    SELECT date_trunc('hour', event_time) AS window_start, hashtag, count(*) AS statuses
    FROM archive_statuses, unnest(tags) uses(hashtag)
    GROUP BY ALL
), scored AS (
    SELECT now.*, coalesce(sum(past.statuses), 0)::BIGINT AS previous, 24 * now.statuses / (previous + 24) AS score
    FROM hours now LEFT JOIN hours past
      ON past.hashtag = now.hashtag
     AND past.window_start BETWEEN now.window_start - INTERVAL 24 HOUR AND now.window_start - INTERVAL 1 HOUR
    GROUP BY now.window_start, now.hashtag, now.statuses
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY score DESC, statuses DESC, hashtag)::INTEGER AS rank,
       hashtag, statuses, previous, score
FROM scored
QUALIFY rank <= 5
