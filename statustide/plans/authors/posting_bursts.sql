WITH posts AS (
    SELECT author_id, created_at,
           count(*) OVER (timeline RANGE BETWEEN 3599999 PRECEDING AND CURRENT ROW) AS in_span,
           created_at - lag(created_at) OVER timeline AS gap
    FROM unique_statuses
    WHERE author_id IS NOT NULL
    WINDOW timeline AS (PARTITION BY author_id ORDER BY created_at)
)
SELECT author_id, count(*) AS statuses, max(in_span) AS peak_statuses,
       first(created_at ORDER BY in_span DESC, created_at) AS peak_end, median(gap::DOUBLE) AS median_gap
FROM posts
GROUP BY author_id
HAVING count(*) >= 2
