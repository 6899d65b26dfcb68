SELECT msg_partition, count(*) AS records, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (gap > 0) AS gaps, sum(gap)::BIGINT AS missing_offsets, max(gap) AS largest_gap,
       count(msg_value) - count(DISTINCT msg_value) AS repeated_values,
       count(*) / (SELECT count(*) FROM status_topic) AS share
FROM (
    SELECT *, coalesce(msg_offset - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - 1, 0) AS gap
    FROM status_topic
)
GROUP BY msg_partition
