-- Each valid capture's words without stop words, and their bigrams.
SELECT capture_id, event_time, lang, retweet, words,
       [w FOR w IN words IF NOT list_contains(stop, w)] AS filtered,
       [filtered[i] || ' ' || filtered[i + 1] FOR i IN range(1, len(filtered))] AS bigrams
FROM archive_statuses, (SELECT coalesce(list(word), []) AS stop FROM stop_words)
