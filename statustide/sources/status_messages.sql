-- Every record of the status log, with its payload if it has a payload object.
SELECT *, CASE WHEN json_type(message, '$.payload') = 'OBJECT' THEN message -> '$.payload' END AS payload
FROM (
    SELECT *, try(decode(msg_value)::JSON) AS message
    FROM status_topic
)
