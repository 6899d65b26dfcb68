WITH locations AS (
    SELECT [w FOR w IN string_split_regex(lower(location), '(@[A-Za-z0-9]+)|([^A-Za-z])|(\w+://\S+)')
              IF w <> '' AND NOT list_contains(stop, w)] AS words
    FROM decoded_messages, (SELECT coalesce(list(word), []) AS stop FROM stop_words)
    WHERE location IS NOT NULL
)
SELECT 'term_frequency' AS feature, 'append' AS output_mode, count(*) AS row_count,
       coalesce(sum(len(words)), 0)::BIGINT AS total
FROM topic_statuses
UNION ALL
SELECT 'engagement', 'complete', count(DISTINCT (window_start, lang)), count(status_id)
FROM topic_statuses
UNION ALL
SELECT 'hashtags', 'complete', count(DISTINCT (window_start, lang, item)), count(item)
FROM topic_statuses, unnest(hashtags) uses(item)
UNION ALL
SELECT 'words', 'complete', count(DISTINCT (window_start, lang, item)), count(item)
FROM topic_statuses, unnest(words) uses(item)
UNION ALL
SELECT 'mentions', 'complete', count(DISTINCT (window_start, lang, item)), count(item)
FROM topic_statuses, unnest(mentions) uses(item)
UNION ALL
SELECT 'location', 'append', count(*), coalesce(sum(greatest(len(words) - 1, 0)), 0)::BIGINT
FROM locations
