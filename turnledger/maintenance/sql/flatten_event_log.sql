SELECT event_time, event_type, session_id, invocation_id, user_id, agent, status, model, root_agent, user_timezone,
    tool_name, user_text, answer_text, prompt_tokens, completion_tokens, total_tokens, total_ms, ttft_ms
FROM @parsed_events
