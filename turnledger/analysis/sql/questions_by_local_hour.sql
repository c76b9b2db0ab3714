WITH zones AS (
    SELECT name FROM pg_timezone_names() WHERE name = 'UTC' OR (name LIKE '%/%' AND name NOT LIKE 'SystemV/%')
)
SELECT name AS user_timezone, hour(timezone(name, event_time)) AS local_hour, count(*) AS questions,
    count(DISTINCT user_id) AS users
FROM @parsed_events asked LEFT JOIN zones ON asked.user_timezone = name
WHERE event_type = 'USER_MESSAGE_RECEIVED'
GROUP BY ALL
