SELECT request_id, event_time, agent, model, invocation_id, prompt_tokens, completion_tokens, total_tokens,
    calculated_usd_cost, prompt, response,
    (sum(total_tokens) OVER (PARTITION BY request_id))::BIGINT AS session_tokens
FROM drilldowns JOIN @llm_calls USING (session_id)
WHERE event_time BETWEEN range_start AND range_end
ORDER BY request_id, event_time
