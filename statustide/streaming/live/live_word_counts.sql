SELECT window_start, window_end, lang, word_token, count(word_token) AS count_words
FROM topic_statuses, unnest(words) uses(word_token)
GROUP BY window_start, window_end, lang, word_token
