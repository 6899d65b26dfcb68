WITH counts AS (
    SELECT event_time::DATE AS day, lang, word, count(*) AS occurrences
    FROM content_words, unnest(filtered) uses(word)
    GROUP BY ALL
)
SELECT today.day, today.lang,
       row_number() OVER (PARTITION BY today.day, today.lang
                          ORDER BY today.occurrences DESC, today.word)::INTEGER AS rank,
       today.word, today.occurrences, coalesce(yesterday.occurrences, 0) AS day_before
FROM counts today LEFT JOIN counts yesterday
  ON yesterday.day = today.day - 1 AND yesterday.word = today.word AND yesterday.lang IS NOT DISTINCT FROM today.lang
QUALIFY rank <= 20
