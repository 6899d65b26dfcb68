WITH uses AS (
    SELECT 'hashtags' AS feature, event_time, window_start, window_end, lang, unnest(hashtags) AS item
    FROM topic_statuses
    UNION ALL
    SELECT 'words', event_time, window_start, window_end, lang, unnest(words) FROM topic_statuses
    UNION ALL
    SELECT 'mentions', event_time, window_start, window_end, lang, unnest(mentions) FROM topic_statuses
)
SELECT feature, window_start, window_end, lang, item, count(item) AS item_count
FROM uses
WHERE event_time >= TIMESTAMP '1970-01-01'
GROUP BY feature, window_start, window_end, lang, item
QUALIFY window_end <= max(max(event_time)) OVER (PARTITION BY feature) - INTERVAL 1 HOUR
