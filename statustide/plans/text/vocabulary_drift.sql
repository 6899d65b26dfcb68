WITH counts AS (
    SELECT lang, word, count(*) FILTER (NOT is_live) AS archived, count(*) FILTER (is_live) AS live
    FROM sightings, unnest(words) uses(word)
    GROUP BY ALL
), shares AS (
    SELECT *, archived / nullif(sum(archived) OVER (PARTITION BY lang), 0) AS p,
           live / nullif(sum(live) OVER (PARTITION BY lang), 0) AS q
    FROM counts
)
SELECT lang, sum(archived)::BIGINT AS archived_words, sum(live)::BIGINT AS live_words,
       sum(if(p > 0, p * log2(2 * p / (p + q)), 0) + if(q > 0, q * log2(2 * q / (p + q)), 0)) / 2 AS divergence,
       sum(if(archived = 0, q, 0)) AS unseen_share,
       first(word ORDER BY live DESC, word) FILTER (archived = 0) AS top_unseen
FROM shares
WHERE p IS NOT NULL AND q IS NOT NULL
GROUP BY lang
