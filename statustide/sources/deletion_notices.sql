-- The well-formed deletion notices that name a status.
SELECT msg_partition, msg_offset, msg_time,
       message ->> '$.payload.StatusId' AS status_id,
       message ->> '$.payload.UserId' AS user_id
FROM (
    SELECT *, try(decode(msg_value)::JSON) AS message
    FROM deletion_topic
)
WHERE status_id IS NOT NULL
