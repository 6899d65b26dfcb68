WITH spans AS (
    SELECT status_id, count(*) AS sightings, min(seen_at) AS first_seen, max(seen_at) AS last_seen,
           list({'favorites': favorite_count::BIGINT, 'retweets': retweet_count::BIGINT}
                ORDER BY seen_at, favorite_count NULLS FIRST, retweet_count NULLS FIRST) AS counts
    FROM sightings
    WHERE status_id IS NOT NULL
    GROUP BY status_id
)
SELECT status_id, sightings, first_seen, last_seen,
       counts[-1].favorites - counts[1].favorites AS favorites_gained,
       counts[-1].retweets - counts[1].retweets AS retweets_gained,
       (counts[-1].favorites >= 10) > (counts[1].favorites >= 10) AS turned_positive,
       (counts[-1].retweets >= 50) > (counts[1].retweets >= 50) AS turned_viral
FROM spans
WHERE first_seen < last_seen
