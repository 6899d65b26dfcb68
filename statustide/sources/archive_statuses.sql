-- The valid captures of the archive, flat, with what the scalar rules derive from each.
SELECT capture_id, captured_at, status_id, created_at, text, source, lang, retweet, favorite_count, retweet_count,
       nullif(in_reply_to_status_id, '-1') AS parent_id,
       author.id AS author_id, author.screen_name, author.location, author.followers_count,
       author.friends_count, author.statuses_count, author.utc_offset, author.verified,
       mentions AS mention_entities, geo_location.latitude, geo_location.longitude, place.country_code,
       make_timestamp(created_at // if(abs(created_at::HUGEINT) <= 9e15, 1000, 1000000000) * 1000000) AS event_time,
       epoch_us(captured_at) // 1000 AS seen_millis,
       created_at NOT BETWEEN seen_millis - 3650 * 86400000::BIGINT AND seen_millis + 86400000 AS misdated,
       if(misdated, seen_millis, created_at) AS believable_at,
       coalesce(list_distinct([h.text FOR h IN hashtags IF h.text <> '']), []) AS tags,
       [w FOR w IN string_split_regex(lower(text), '(@[A-Za-z0-9]+)|([^A-Za-z])|(\w+://\S+)') IF w <> ''] AS words,
       CASE WHEN text = '' THEN 1 WHEN rtrim(text, ' ') = '' THEN 0
            ELSE len(string_split(rtrim(text, ' '), ' ')) END::INTEGER AS word_length,
       length(regexp_replace(text, '[\x{10000}-\x{10FFFF}]', '..', 'g'))::INTEGER AS character_length
FROM status_archive
WHERE text IS NOT NULL AND created_at IS NOT NULL
