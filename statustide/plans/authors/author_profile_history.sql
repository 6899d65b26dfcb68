WITH changes AS (
    SELECT *, to_json((screen_name, location, verified))::VARCHAR AS profile,
           lag(profile) OVER (PARTITION BY author_id ORDER BY created_at, capture_id) AS previous,
           profile IS DISTINCT FROM previous AS changed
    FROM archive_statuses
    WHERE author_id IS NOT NULL
), numbered AS (
    SELECT *, sum(changed::INTEGER) OVER (PARTITION BY author_id ORDER BY created_at, capture_id)::INTEGER AS version
    FROM changes
)
SELECT author_id, version, screen_name, location, verified, min(created_at) AS valid_from,
       lead(min(created_at)) OVER (PARTITION BY author_id ORDER BY version) AS valid_to, count(*) AS statuses
FROM numbered
GROUP BY author_id, version, screen_name, location, verified
