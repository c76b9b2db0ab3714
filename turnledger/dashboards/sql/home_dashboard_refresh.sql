SELECT selection_id, ifnull(sessions, 0) AS total_sessions, ifnull(questions, 0) AS total_questions, tokens, usd_cost
FROM saved_selections
LEFT JOIN (
    SELECT selection_id, count(DISTINCT session_id) AS sessions, sum(session_total_tokens)::BIGINT AS tokens,
        sum(session_total_cost_usd) AS usd_cost
    FROM @selected_sessions GROUP BY ALL
) USING (selection_id)
LEFT JOIN (
    SELECT selection_id, count(*) AS questions
    FROM @selected_events WHERE event_type = 'USER_MESSAGE_RECEIVED' GROUP BY ALL
) USING (selection_id)
