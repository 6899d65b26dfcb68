WITH arrivals AS (
    SELECT window_end,
           max(event_time) OVER (ORDER BY epoch_us(msg_time)
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier
    FROM topic_statuses
), judged AS (
    SELECT delay_minutes, window_end, window_end <= frontier - to_minutes(delay_minutes) AS is_lost
    FROM (VALUES (0), (10), (60), (360), (1440)) delays(delay_minutes) LEFT JOIN arrivals ON true
)
SELECT delay_minutes, count(window_end) AS statuses, count(*) FILTER (is_lost) AS lost,
       lost / nullif(statuses, 0) AS lost_share, count(DISTINCT window_end) FILTER (is_lost) AS hours_affected
FROM judged
GROUP BY delay_minutes
