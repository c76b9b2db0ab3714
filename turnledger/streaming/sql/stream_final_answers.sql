SELECT session_id, invocation_id, event_time, user_id, answer_text AS message
FROM @parsed_events
WHERE event_type = 'LLM_RESPONSE'
QUALIFY row_number() OVER (
    PARTITION BY session_id, invocation_id
    ORDER BY event_time DESC, answer_text DESC NULLS LAST, user_id DESC NULLS LAST) = 1
