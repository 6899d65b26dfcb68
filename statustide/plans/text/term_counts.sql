SELECT capture_id, status_id, word, count(*) AS tf
FROM archive_statuses, unnest(words) uses(word)
GROUP BY ALL
