-- Every record of the status log with the flat status columns. Quotes keep a mistyped value from casting.
SELECT msg_partition, msg_offset, msg_time, msg_value, message, payload,
       payload ->> '$.Id' AS status_id,
       try_cast((payload -> '$.CreatedAt')::VARCHAR AS BIGINT) AS created_at,
       payload ->> '$.Text' AS text,
       payload ->> '$.Source' AS source,
       payload ->> '$.Lang' AS lang,
       try_cast((payload -> '$.FavoriteCount')::VARCHAR AS INTEGER) AS favorite_count,
       try_cast((payload -> '$.Retweet')::VARCHAR AS BOOLEAN) AS retweet,
       try_cast((payload -> '$.RetweetCount')::VARCHAR AS INTEGER) AS retweet_count,
       payload ->> '$.User.Id' AS author_id,
       payload ->> '$.User.ScreenName' AS screen_name,
       payload ->> '$.User.Location' AS location,
       try_cast((payload -> '$.User.FollowersCount')::VARCHAR AS INTEGER) AS followers_count,
       try_cast((payload -> '$.User.FriendsCount')::VARCHAR AS INTEGER) AS friends_count,
       try_cast((payload -> '$.User.StatusesCount')::VARCHAR AS INTEGER) AS statuses_count,
       try_cast((payload -> '$.User.Verified')::VARCHAR AS BOOLEAN) AS verified,
       [(h ->> '$.Text') FOR h IN try_cast(payload -> '$.HashtagEntities' AS JSON[])] AS hashtags,
       [(m ->> '$.ScreenName') FOR m IN try_cast(payload -> '$.UserMentionEntities' AS JSON[])] AS mentions,
       [(m ->> '$.Id') FOR m IN try_cast(payload -> '$.UserMentionEntities' AS JSON[])] AS mention_ids
FROM status_messages
