WITH audiences AS (
    SELECT hashtag, author_id, count(*) OVER (PARTITION BY hashtag) AS authors
    FROM archive_statuses, unnest(tags) uses(hashtag)
    WHERE author_id IS NOT NULL
    GROUP BY hashtag, author_id
    QUALIFY authors >= 5
)
SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, count(*) AS shared_authors,
       count(*) / (a.authors + b.authors - count(*)) AS jaccard
FROM audiences a JOIN audiences b ON a.author_id = b.author_id AND a.hashtag < b.hashtag
GROUP BY a.hashtag, b.hashtag, a.authors, b.authors
HAVING 6 * count(*) >= a.authors + b.authors
