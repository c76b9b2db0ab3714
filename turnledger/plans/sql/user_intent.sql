SELECT event_time, session_id, user_id, text_summary AS raw_user_prompt, user_timezone
FROM @parsed_events
WHERE event_type = 'USER_MESSAGE_RECEIVED'
