WITH uses AS (
    SELECT capture_id, hashtag, count(*) OVER (PARTITION BY hashtag) AS statuses
    FROM archive_statuses, unnest(tags) written(hashtag)
)
SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, count(*) AS together,
       a.statuses AS statuses_a, b.statuses AS statuses_b,
       count(*) * (SELECT count(DISTINCT capture_id) FROM uses) / (a.statuses * b.statuses) AS lift
FROM uses a JOIN uses b ON a.capture_id = b.capture_id AND a.hashtag < b.hashtag
GROUP BY a.hashtag, b.hashtag, a.statuses, b.statuses
HAVING count(*) >= 2
