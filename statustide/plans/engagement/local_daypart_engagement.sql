WITH originals AS (
    SELECT lang, favorite_count,
           CASE WHEN utc_offset BETWEEN -64800 AND 64800 THEN event_time + to_seconds(utc_offset) END AS clock
    FROM archive_statuses
    WHERE NOT retweet
)
SELECT lang, isodow(clock)::INTEGER AS weekday, coalesce(parts_of_day, 'unknown') AS parts_of_day,
       count(*) AS statuses, count(*) / sum(count(*)) OVER (PARTITION BY lang) AS share,
       avg((favorite_count >= 10)::INTEGER) AS positive_rate
FROM originals LEFT JOIN day_parts ON hour_of_day = hour(clock)
GROUP BY 1, 2, 3
