WITH terms AS (
    SELECT capture_id, word, count(*) AS tf, count(*) OVER (PARTITION BY word) AS df
    FROM archive_statuses, unnest(words) uses(word)
    GROUP BY capture_id, word
)
SELECT *, tf * ln(((SELECT count(*) FROM archive_statuses) + 1) / (df + 1)) AS weight
FROM terms
