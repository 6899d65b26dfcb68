WITH members AS (
    SELECT msg_time, unnest(json_keys(payload)) AS field, unnest(payload -> '$.*')::VARCHAR AS written
    FROM status_messages
)
SELECT field,
       CASE WHEN written IS NULL OR written = 'null' THEN 'null' WHEN written IN ('true', 'false') THEN 'boolean'
            WHEN written[1] = '"' THEN 'string' WHEN written[1] = '[' THEN 'array' WHEN written[1] = '{' THEN 'object'
            WHEN regexp_full_match(written, '-?[0-9]+') THEN 'integer' ELSE 'number' END AS json_type,
       count(*) AS messages,
       count(*) / (SELECT count(payload) FROM status_messages) AS share,
       field IN ('CreatedAt', 'Id', 'Text', 'Source', 'Truncated', 'InReplyToStatusId', 'InReplyToUserId',
                 'InReplyToScreenName', 'GeoLocation', 'Place', 'Favorited', 'Retweeted', 'FavoriteCount', 'User',
                 'Retweet', 'Contributors', 'UserMentionEntities', 'HashtagEntities', 'RetweetCount', 'RetweetedByMe',
                 'CurrentUserRetweetId', 'PossiblySensitive', 'Lang', 'WithheldInCountries') AS declared,
       min(msg_time) AT TIME ZONE 'UTC' AS first_seen
FROM members
GROUP BY 1, 2
