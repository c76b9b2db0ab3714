WITH per_user AS (
    SELECT session_id, user_id, min(event_time) AS session_start, max(event_time) AS session_end,
        (max(us) - min(us)) // 1000 AS session_duration_ms,
        count(DISTINCT invocation_id) AS total_turns,
        count(*) FILTER (event_type = 'USER_MESSAGE_RECEIVED') AS human_messages,
        count(*) FILTER (event_type = 'LLM_REQUEST') AS total_llm_calls,
        count(*) FILTER (event_type = 'TOOL_COMPLETED') AS total_tools_executed,
        count(*) FILTER (is_error) AS total_errors,
        sum(call_tokens) AS own_total,
        sum(prompt_tokens) FILTER (event_type = 'LLM_RESPONSE') AS own_prompt,
        sum(completion_tokens) FILTER (event_type = 'LLM_RESPONSE') AS own_completion,
        sum(call_cost) AS own_cost,
        max(ttft_ms) AS slowest
    FROM @priced_events
    GROUP BY session_id, user_id
)
SELECT * EXCLUDE (own_total, own_prompt, own_completion, own_cost, slowest),
    (sum(own_total) FILTER (session_id IS NOT NULL) OVER whole)::BIGINT AS session_total_tokens,
    (sum(own_prompt) FILTER (session_id IS NOT NULL) OVER whole)::BIGINT AS session_prompt_tokens,
    (sum(own_completion) FILTER (session_id IS NOT NULL) OVER whole)::BIGINT AS session_completion_tokens,
    sum(own_cost) FILTER (session_id IS NOT NULL) OVER whole AS session_total_cost_usd,
    slowest AS max_ttft_ms
FROM per_user
WINDOW whole AS (PARTITION BY session_id)
