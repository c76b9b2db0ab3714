SELECT selection_id, day, ifnull(sessions, 0) AS sessions, ifnull(questions, 0) AS questions,
    total_tokens, input_tokens, output_tokens
FROM (
    SELECT selection_id, make_timestamp(epoch_us(session_start))::DATE AS day, count(DISTINCT session_id) AS sessions,
        sum(session_total_tokens)::BIGINT AS total_tokens, sum(session_prompt_tokens)::BIGINT AS input_tokens,
        sum(session_completion_tokens)::BIGINT AS output_tokens
    FROM @selected_sessions GROUP BY ALL
)
FULL JOIN (
    SELECT selection_id, event_date AS day, count(*) AS questions
    FROM @selected_events WHERE event_type = 'USER_MESSAGE_RECEIVED' GROUP BY ALL
) USING (selection_id, day)
