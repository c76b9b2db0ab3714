SELECT event_time, session_id, user_id, 'Human' AS speaker, user_text AS message
FROM @parsed_events
WHERE event_type = 'USER_MESSAGE_RECEIVED'
UNION ALL
SELECT event_time, session_id, user_id, 'Agent', message FROM @stream_final_answers
