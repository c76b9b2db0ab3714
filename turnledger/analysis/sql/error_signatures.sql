SELECT
    trim(regexp_replace(regexp_replace(
        lower(string_split(error_message, chr(10))[1]), '[0-9]+', '#', 'g'), '[ \t\r]+', ' ', 'g'), ' ') AS signature,
    count(*) AS errors, count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users,
    count(DISTINCT tool_name) AS tools, min(event_time) AS first_seen, max(event_time) AS last_seen,
    min(error_message) AS example
FROM @parsed_events
WHERE is_error
GROUP BY signature
