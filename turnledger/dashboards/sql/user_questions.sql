SELECT selection_id, event_time, text_summary AS raw_user_prompt
FROM @selected_events
WHERE chosen AND event_type = 'USER_MESSAGE_RECEIVED'
ORDER BY selection_id, event_time DESC
