WITH terms AS (
    SELECT capture_id, word, count(*) AS tf FROM archive_statuses, unnest(words) uses(word) GROUP BY ALL
), vocabulary AS (
    SELECT word, (row_number() OVER (ORDER BY sum(tf) DESC, word) - 1)::INTEGER AS slot
    FROM terms GROUP BY word QUALIFY slot < 262144
), vectors AS (
    SELECT capture_id, list(slot ORDER BY slot) AS slots, list(tf::DOUBLE ORDER BY slot) AS counts
    FROM terms JOIN vocabulary USING (word) GROUP BY capture_id
)
SELECT capture_id, coalesce(slots, []) AS slots, coalesce(counts, []) AS counts,
       (SELECT count(*) FROM vocabulary)::INTEGER AS vocabulary_size
FROM archive_statuses LEFT JOIN vectors USING (capture_id)
