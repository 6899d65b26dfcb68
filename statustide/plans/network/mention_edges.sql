SELECT sent.*, coalesce(back.statuses, 0) AS returned
FROM mention_links sent
LEFT JOIN mention_links back ON back.source_id = sent.target_id AND back.target_id = sent.source_id
