SELECT (3 - bit_count(grouping(date, parts_of_day, language)))::INTEGER AS level, date, parts_of_day, language,
       count(*) AS statuses, count(DISTINCT author_id) AS authors,
       count(*) FILTER (favorite_count >= 50) AS positive, count(*) FILTER (retweet_count >= 100) AS viral,
       count(*) FILTER (followers_count >= 3000) AS influenced
FROM (
    SELECT *, event_time::DATE AS date, language_name AS language
    FROM archive_statuses LEFT JOIN language_names USING (lang) JOIN day_parts ON hour_of_day = hour(event_time)
)
GROUP BY ROLLUP (date, parts_of_day, language)
HAVING count(*) > 0
