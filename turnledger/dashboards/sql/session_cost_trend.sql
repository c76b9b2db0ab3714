SELECT selection_id, session_id, user_id, session_start, session_total_cost_usd AS cost_usd
FROM @selected_sessions
WHERE chosen
ORDER BY selection_id, session_start
