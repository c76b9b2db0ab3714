SELECT selection_id, turn_duration_ms FROM @selected_turns
