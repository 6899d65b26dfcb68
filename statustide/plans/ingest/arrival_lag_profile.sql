WITH lags AS (
    SELECT date_trunc('hour', msg_time AT TIME ZONE 'UTC') AS arrival_hour,
           if(misdated, NULL, epoch_us(msg_time) // 1000000 - created_at // 1000) AS lag
    FROM topic_statuses
)
SELECT arrival_hour, count(*) AS statuses, count(*) FILTER (lag < 0) AS early, count(*) FILTER (lag > 3600) AS late,
       count(*) - count(lag) AS misdated, max(lag) AS greatest_lag, median(lag) AS median_lag
FROM lags
GROUP BY arrival_hour
