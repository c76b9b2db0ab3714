SELECT event_date AS day, count(DISTINCT session_id) AS active_sessions,
    count(*) FILTER (event_type = 'USER_MESSAGE_RECEIVED') AS questions, sum(call_tokens)::BIGINT AS total_tokens,
    (sum(prompt_tokens) FILTER (event_type = 'LLM_RESPONSE'))::BIGINT AS input_tokens,
    (sum(completion_tokens) FILTER (event_type = 'LLM_RESPONSE'))::BIGINT AS output_tokens,
    sum(call_cost) AS cost_usd
FROM @priced_events
GROUP BY event_date
