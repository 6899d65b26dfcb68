WITH RECURSIVE mutual AS MATERIALIZED (
    SELECT source_id, target_id FROM mention_links INTERSECT SELECT target_id, source_id FROM mention_links
), reach AS (
    SELECT source_id AS account_id, source_id AS member FROM mutual
    UNION
    SELECT account_id, target_id FROM reach JOIN mutual ON source_id = member
)
SELECT account_id, min(member) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM mutual WHERE source_id = account_id) AS ties
FROM reach
GROUP BY account_id
