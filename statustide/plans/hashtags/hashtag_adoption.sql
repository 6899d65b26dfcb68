WITH uses AS (
    SELECT hashtag, author_id AS account_id, min(believable_at) AS used_at, count(*) FILTER (misdated) AS misdated
    FROM archive_statuses, unnest(tags) written(hashtag)
    WHERE author_id IS NOT NULL
    GROUP BY ALL
), exposures AS (
    SELECT hashtag, mention.id AS account_id, min(believable_at) AS exposed_at
    FROM archive_statuses, unnest(tags) written(hashtag), unnest(mention_entities) entities(mention)
    WHERE mention.id <> author_id
    GROUP BY ALL
)
SELECT hashtag, count(used_at) AS authors, count(*) FILTER (used_at IS NULL OR exposed_at < used_at) AS exposed,
       count(*) FILTER (exposed_at < used_at) AS adopters, adopters / nullif(exposed, 0) AS adoption_rate,
       avg(used_at - exposed_at) FILTER (exposed_at < used_at) AS average_delay,
       coalesce(sum(misdated), 0)::BIGINT AS misdated
FROM uses FULL JOIN exposures USING (hashtag, account_id)
GROUP BY hashtag
