SELECT capture_id, words, filtered, bigrams FROM content_words
