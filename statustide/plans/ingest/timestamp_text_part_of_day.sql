WITH signups AS (
    SELECT DISTINCT payload ->> '$.User.Id' AS user_id, payload ->> '$.User.CreatedAt' AS signup_text
    FROM status_messages
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(signup_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}([+-]\d{4}|Z)')
                THEN try_strptime(replace(signup_text, 'Z', '+0000'), '%Y-%m-%dT%H:%M:%S.%g%z') AT TIME ZONE 'UTC'
           END AS signup_time
    FROM signups
    WHERE user_id IS NOT NULL AND signup_text IS NOT NULL
)
SELECT user_id, signup_text, signup_time, parts_of_day
FROM parsed LEFT JOIN day_parts ON hour_of_day = hour(signup_time)
