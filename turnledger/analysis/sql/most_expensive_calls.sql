SELECT model,
    row_number() OVER (
        PARTITION BY model
        ORDER BY round(call_cost, 9) DESC, event_time, session_id NULLS FIRST, invocation_id NULLS FIRST,
            agent NULLS FIRST, prompt_tokens, completion_tokens
    ) AS position,
    event_time, session_id, invocation_id, agent, prompt_tokens, completion_tokens, call_cost AS cost_usd, prompt
FROM @prompted_calls
WHERE call_cost > 0
QUALIFY position <= 20
