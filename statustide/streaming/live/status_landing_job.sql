SELECT (msg_time AT TIME ZONE 'UTC')::DATE AS arrival_date,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN json_type(message) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN payload IS NULL THEN 'no_payload'
            WHEN text IS NULL THEN 'no_text'
            WHEN created_at IS NULL THEN 'no_time'
            ELSE 'landed' END AS outcome,
       count(*) AS records,
       min(msg_time) AT TIME ZONE 'UTC' AS first_arrival,
       max(msg_time) AT TIME ZONE 'UTC' AS last_arrival
FROM decoded_messages
GROUP BY 1, 2
