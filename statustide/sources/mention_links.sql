-- Who mentions whom, over the first capture of each status.
SELECT author_id AS source_id, mention.id AS target_id, count(DISTINCT status_id) AS statuses,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM unique_statuses, unnest(mention_entities) entities(mention)
WHERE mention.id <> author_id
GROUP BY ALL
