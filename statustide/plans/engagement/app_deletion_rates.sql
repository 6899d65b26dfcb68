WITH posts AS (
    SELECT status_id, created_at,
           replace(CASE WHEN source LIKE '<a %</a>' THEN source[instr(source, '>') + 1:-5] ELSE source END,
                   '&amp;', '&') AS app
    FROM sightings
    WHERE status_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY created_at, app NULLS FIRST) = 1
), lives AS (
    SELECT app, epoch_us(min(msg_time)) // 1000000 - created_at // 1000 AS lifetime
    FROM posts LEFT JOIN deletion_notices USING (status_id)
    GROUP BY status_id, app, created_at
)
SELECT app, count(*) AS statuses, count(lifetime) AS deleted, deleted / statuses AS deletion_rate,
       median(lifetime) FILTER (lifetime >= 0) AS median_lifetime
FROM lives
GROUP BY app
