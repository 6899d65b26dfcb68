SELECT msg_partition, msg_offset, status_id AS id, created_at, text, lang,
       try_cast((payload -> '$.Truncated')::VARCHAR AS BOOLEAN) AS truncated,
       retweet, favorite_count, retweet_count,
       try_cast((payload -> '$.InReplyToStatusId')::VARCHAR AS BIGINT) AS in_reply_to_status_id,
       try_cast((payload -> '$.InReplyToUserId')::VARCHAR AS BIGINT) AS in_reply_to_user_id,
       payload ->> '$.InReplyToScreenName' AS in_reply_to_screen_name,
       try_cast((payload -> '$.GeoLocation.Latitude')::VARCHAR AS FLOAT) AS latitude,
       try_cast((payload -> '$.GeoLocation.longitude')::VARCHAR AS FLOAT) AS longitude,
       payload ->> '$.Place.FullName' AS place_name,
       payload ->> '$.Place.CountryCode' AS country_code,
       author_id AS user_id, screen_name,
       try_cast((payload -> '$.User.UtcOffset')::VARCHAR AS INTEGER) AS utc_offset,
       try_cast((payload -> '$.PossiblySensitive')::VARCHAR AS BOOLEAN) AS possibly_sensitive,
       try_cast(payload -> '$.WithheldInCountries' AS VARCHAR[]) AS withheld_in_countries
FROM decoded_messages
