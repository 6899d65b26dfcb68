WITH pauses AS (
    SELECT author_id, event_time, retweet,
           epoch(event_time) - epoch(lag(event_time) OVER (PARTITION BY author_id ORDER BY event_time)) AS pause
    FROM topic_statuses
    WHERE author_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY author_id ORDER BY event_time) AS session FROM pauses
)
SELECT author_id AS user_id, min(event_time) AS first_time, max(event_time) AS last_time,
       count(*) AS statuses, count(*) FILTER (retweet) AS retweets
FROM numbered
GROUP BY author_id, session
