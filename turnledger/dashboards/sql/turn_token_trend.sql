SELECT selection_id, session_id, invocation_id, user_id, turn_start, tokens
FROM @selected_turns
ORDER BY selection_id, turn_start
