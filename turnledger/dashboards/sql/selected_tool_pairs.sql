SELECT *
FROM @tool_usage JOIN @selection_filters ON event_time BETWEEN range_start AND range_end
WHERE (only_user IS NULL OR only_user = user_id) AND (only_session IS NULL OR only_session = session_id)
