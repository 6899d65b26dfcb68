WITH counts AS (
    SELECT lang, split_part(bigram, ' ', 1) AS first_word, split_part(bigram, ' ', 2) AS second_word,
           count(*) AS occurrences
    FROM content_words, unnest(bigrams) uses(bigram)
    WHERE retweet IS NOT TRUE
    GROUP BY ALL
)
SELECT *,
       occurrences * sum(occurrences) OVER (PARTITION BY lang)
           / (sum(occurrences) OVER (PARTITION BY lang, first_word)
              * sum(occurrences) OVER (PARTITION BY lang, second_word)) AS lift
FROM counts
QUALIFY occurrences >= 3
