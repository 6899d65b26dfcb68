WITH uses AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(15 * back) AS window_start,
           unnest(tags) AS hashtag, followers_count
    FROM topic_statuses, range(4) quarters(back)
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, hashtag,
       count(*) AS statuses, count(*) FILTER (followers_count >= 3000) AS influenced
FROM uses
GROUP BY window_start, hashtag
