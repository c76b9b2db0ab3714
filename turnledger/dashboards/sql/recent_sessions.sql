SELECT selection_id,
    row_number() OVER (
        PARTITION BY selection_id ORDER BY session_start DESC, session_id NULLS FIRST, user_id NULLS FIRST
    ) AS position,
    session_id, user_id, session_start, session_end, total_turns, session_total_tokens, session_total_cost_usd
FROM @selected_sessions
QUALIFY position <= 20
