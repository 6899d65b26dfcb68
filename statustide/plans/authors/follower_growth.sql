WITH days AS (
    SELECT author_id, event_time::DATE AS day, last(followers_count ORDER BY created_at, capture_id) AS followers
    FROM archive_statuses
    WHERE author_id IS NOT NULL AND followers_count IS NOT NULL
    GROUP BY ALL
)
SELECT *, lag(day) OVER timeline AS previous_day, followers::BIGINT - lag(followers) OVER timeline AS growth,
       coalesce(followers >= 3000 AND lag(followers) OVER timeline < 3000, false) AS became_influencer
FROM days
WINDOW timeline AS (PARTITION BY author_id ORDER BY day)
