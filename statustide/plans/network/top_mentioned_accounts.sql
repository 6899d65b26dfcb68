WITH mentions AS (
    SELECT event_time::DATE AS day, capture_id, author_id, mention.id AS account_id, mention.screen_name
    FROM archive_statuses, unnest(mention_entities) entities(mention)
    WHERE mention.id <> author_id
), names AS (
    SELECT day, account_id, screen_name FROM mentions WHERE screen_name IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY day, account_id ORDER BY count(*) DESC, screen_name) = 1
), accounts AS (
    SELECT day, account_id, count(DISTINCT author_id) AS authors, count(DISTINCT capture_id) AS statuses
    FROM mentions GROUP BY ALL
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY authors DESC, statuses DESC, account_id)::INTEGER AS rank,
       account_id, screen_name, authors, statuses
FROM accounts LEFT JOIN names USING (day, account_id)
QUALIFY rank <= 20
