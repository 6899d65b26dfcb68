SELECT msg_partition, msg_offset, payload ->> '$.CreatedAt' AS epoch_text,
       CASE WHEN regexp_full_match(epoch_text, '[+-]?[0-9]{1,38}')
            THEN try_cast(try_cast(epoch_text AS HUGEINT) // 1000 AS BIGINT) END AS epoch_seconds
FROM status_messages
WHERE regexp_full_match((payload -> '$.CreatedAt')::VARCHAR, '".*"|-?[0-9]+')
