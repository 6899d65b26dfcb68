-- The valid statuses of the status log, with what the scalar rules derive from each.
SELECT * EXCLUDE (msg_value, message, payload),
       make_timestamp(created_at // if(abs(created_at::HUGEINT) <= 9e15, 1000, 1000000000) * 1000000) AS event_time,
       epoch_us(msg_time) // 1000 AS seen_millis,
       created_at NOT BETWEEN seen_millis - 3650 * 86400000::BIGINT AND seen_millis + 86400000 AS misdated,
       if(misdated, seen_millis, created_at) AS believable_at,
       time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end,
       coalesce(list_distinct([h FOR h IN hashtags IF h <> '']), []) AS tags,
       [w FOR w IN string_split_regex(lower(text), '(@[A-Za-z0-9]+)|([^A-Za-z])|(\w+://\S+)') IF w <> ''] AS words,
       CASE WHEN text = '' THEN 1 WHEN rtrim(text, ' ') = '' THEN 0
            ELSE len(string_split(rtrim(text, ' '), ' ')) END::INTEGER AS word_length,
       length(regexp_replace(text, '[\x{10000}-\x{10FFFF}]', '..', 'g'))::INTEGER AS character_length
FROM decoded_messages
WHERE text IS NOT NULL AND created_at IS NOT NULL
