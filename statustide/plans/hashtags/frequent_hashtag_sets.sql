WITH RECURSIVE uses AS MATERIALIZED (
    SELECT status_id, unnest(tags) AS hashtag FROM unique_statuses
), tagged AS MATERIALIZED (
    SELECT count(DISTINCT status_id) AS total FROM uses
), contained AS (
    SELECT status_id, [hashtag] AS hashtags FROM uses
    UNION ALL
    SELECT status_id, list_append(hashtags, hashtag)
    FROM contained JOIN uses USING (status_id)
    WHERE hashtag > hashtags[-1]
    QUALIFY count(*) OVER (PARTITION BY hashtags, hashtag) >= (SELECT greatest(3, total / 10000) FROM tagged)
)
SELECT hashtags, count(*) AS statuses, count(*) / (SELECT total FROM tagged) AS support
FROM contained
WHERE len(hashtags) >= 2
GROUP BY hashtags
