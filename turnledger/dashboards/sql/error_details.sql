SELECT selection_id, event_time, event_type, session_id, invocation_id, agent, tool_name, error_message
FROM @selected_events
WHERE chosen AND is_error
ORDER BY selection_id, event_time DESC
