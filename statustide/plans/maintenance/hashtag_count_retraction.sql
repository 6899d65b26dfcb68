WITH judged AS (
    SELECT event_time::DATE AS day, unnest(tags) AS hashtag,
           coalesce(status_id IN (SELECT status_id FROM deletion_notices), false) AS deleted
    FROM archive_statuses
)
SELECT day, hashtag, count(*) FILTER (NOT deleted) AS statuses, count(*) FILTER (deleted) AS retracted
FROM judged
GROUP BY day, hashtag
HAVING statuses > 0
