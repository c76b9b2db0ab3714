SELECT event_time, session_id, invocation_id, user_id, agent, model, prompt_tokens, completion_tokens, total_tokens,
    call_cost AS calculated_usd_cost, prompt, coalesce(answer_text, response_json, content_json) AS response
FROM @prompted_calls
