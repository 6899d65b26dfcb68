WITH hashtags AS (
    SELECT capture_id, hashtag, count(*) OVER (PARTITION BY hashtag) AS with_hashtag
    FROM archive_statuses, unnest(tags) written(hashtag)
), pieces AS (
    SELECT DISTINCT capture_id,
           unnest(string_split_regex(lower(regexp_replace(text, '#\S+', ' ', 'g')),
                                     '(@[A-Za-z0-9]+)|([^A-Za-z])|(\w+://\S+)')) AS word
    FROM archive_statuses
), words AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS with_word
    FROM pieces
    WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words)
), ties AS (
    SELECT hashtag, word, count(*) AS together, together / (with_hashtag + with_word - together) AS overlap
    FROM hashtags JOIN words USING (capture_id)
    GROUP BY hashtag, word, with_hashtag, with_word
    HAVING count(*) >= 2
)
SELECT hashtag, row_number() OVER (PARTITION BY hashtag ORDER BY overlap DESC, word)::INTEGER AS rank,
       word, together, overlap
FROM ties
QUALIFY rank <= 5
