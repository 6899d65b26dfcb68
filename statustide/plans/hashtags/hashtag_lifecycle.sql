WITH uses AS (
    SELECT capture_id, author_id, event_time, date_trunc('hour', event_time) AS event_hour,
           spelling, lower(spelling) AS tag
    FROM archive_statuses, unnest(tags) written(spelling)
), spellings AS (
    SELECT tag, spelling FROM uses GROUP BY tag, spelling
    QUALIFY row_number() OVER (PARTITION BY tag ORDER BY count(*) DESC, spelling) = 1
), peaks AS (
    SELECT tag, event_hour AS peak_hour, count(DISTINCT capture_id) AS peak_statuses FROM uses GROUP BY tag, event_hour
    QUALIFY row_number() OVER (PARTITION BY tag ORDER BY peak_statuses DESC, peak_hour) = 1
), spans AS (
    SELECT tag, count(DISTINCT capture_id) AS statuses, count(DISTINCT author_id) AS authors,
           min(event_time) AS first_seen, max(event_time) AS last_seen, count(DISTINCT event_hour) AS active_hours
    FROM uses GROUP BY tag
)
SELECT * FROM spellings JOIN spans USING (tag) JOIN peaks USING (tag)
