WITH hourly AS (
    SELECT window_start, account_id, count(*) AS statuses
    FROM topic_statuses, unnest(list_distinct(mention_ids)) uses(account_id)
    GROUP BY ALL
), archived AS (
    SELECT mention.id AS account_id, count(DISTINCT capture_id) AS captures
    FROM status_archive, unnest(mentions) entities(mention)
    GROUP BY ALL
), span AS (
    SELECT greatest(count(DISTINCT date_trunc('hour', captured_at AT TIME ZONE 'UTC')), 1) AS hours FROM status_archive
)
SELECT window_start, account_id, statuses, coalesce(captures, 0) / hours AS usual
FROM hourly LEFT JOIN archived USING (account_id), span
WHERE statuses >= 3 AND statuses * hours >= 3 * coalesce(captures, 0)
