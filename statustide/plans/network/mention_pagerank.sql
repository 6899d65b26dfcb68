WITH RECURSIVE accounts AS MATERIALIZED (
    SELECT account_id, count(*) OVER () AS n, account_id NOT IN (SELECT source_id FROM mention_links) AS is_sink
    FROM (SELECT source_id AS account_id FROM mention_links UNION SELECT target_id FROM mention_links)
), shares AS MATERIALIZED (
    SELECT source_id, target_id, statuses / sum(statuses) OVER (PARTITION BY source_id) AS share FROM mention_links
), scores AS (
    SELECT 0 AS step, account_id, 1 / n AS score FROM accounts
    UNION ALL
    SELECT step + 1, account_id, (0.15 + 0.85 * sum(sum(spread)) OVER ()) / n + 0.85 * sum(received)
    FROM (
        SELECT step, account_id, 0 AS received, CASE WHEN is_sink THEN score ELSE 0 END AS spread
        FROM scores JOIN accounts USING (account_id)
        UNION ALL
        SELECT step, target_id, score * share, 0 FROM scores JOIN shares ON source_id = account_id
    ) JOIN accounts USING (account_id)
    WHERE step < 20
    GROUP BY step, account_id, n
)
SELECT account_id, score, (SELECT count(*) FROM mention_links WHERE target_id = account_id) AS mentioners
FROM scores
WHERE step = 20
