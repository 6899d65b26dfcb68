WITH located AS (
    SELECT floor(latitude)::INTEGER AS cell_latitude, floor(longitude)::INTEGER AS cell_longitude, *
    FROM archive_statuses
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0)
), leading_hashtags AS (
    SELECT cell_latitude, cell_longitude, top_hashtag FROM located, unnest(tags) uses(top_hashtag)
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY cell_latitude, cell_longitude ORDER BY count(*) DESC, top_hashtag) = 1
), leading_countries AS (
    SELECT cell_latitude, cell_longitude, country_code FROM located WHERE country_code <> ''
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY cell_latitude, cell_longitude ORDER BY count(*) DESC, country_code) = 1
), cells AS (
    SELECT cell_latitude, cell_longitude, count(*) AS statuses, count(DISTINCT author_id) AS authors
    FROM located GROUP BY ALL
)
SELECT * FROM cells
LEFT JOIN leading_hashtags USING (cell_latitude, cell_longitude)
LEFT JOIN leading_countries USING (cell_latitude, cell_longitude)
