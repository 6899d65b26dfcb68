SELECT [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))] AS ngrams
FROM (
    SELECT [w FOR w IN string_split_regex(lower(location), '(@[A-Za-z0-9]+)|([^A-Za-z])|(\w+://\S+)')
              IF w <> '' AND NOT list_contains(stop, w)] AS words
    FROM decoded_messages, (SELECT coalesce(list(word), []) AS stop FROM stop_words)
    WHERE location IS NOT NULL
)
