WITH locations AS (
    SELECT author.id AS author_id,
           [w FOR w IN string_split_regex(lower(author.location), '(@[A-Za-z0-9]+)|([^A-Za-z])|(\w+://\S+)')
              IF w <> '' AND NOT list_contains(stop, w)] AS words
    FROM status_archive, (SELECT coalesce(list(word), []) AS stop FROM stop_words)
), uses AS (
    SELECT author_id, unnest(list_distinct([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])) AS bigram
    FROM locations
)
SELECT bigram, count(*) AS captures, count(DISTINCT author_id) AS authors, rank() OVER (ORDER BY authors DESC) AS rank
FROM uses
GROUP BY bigram
