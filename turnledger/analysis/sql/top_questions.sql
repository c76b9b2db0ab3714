WITH asked AS (
    SELECT root_agent, trim(regexp_replace(lower(user_text), '[ \t\r\n]+', ' ', 'g'), ' ') AS question,
        count(*) AS times_asked, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions,
        max(event_time) AS last_asked
    FROM @parsed_events WHERE event_type = 'USER_MESSAGE_RECEIVED'
    GROUP BY ALL
)
SELECT root_agent, row_number() OVER (PARTITION BY root_agent ORDER BY times_asked DESC, question) AS position,
    * EXCLUDE (root_agent)
FROM asked
WHERE question <> ''
QUALIFY position <= 20
