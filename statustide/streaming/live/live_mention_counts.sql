SELECT window_start, window_end, lang, mention, count(mention) AS count_mentions
FROM topic_statuses, unnest(mentions) uses(mention)
GROUP BY window_start, window_end, lang, mention
