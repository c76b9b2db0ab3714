WITH per_user AS (
    SELECT session_id, invocation_id, user_id, in_turn,
        min(event_time) AS turn_start, max(event_time) AS turn_end, (max(us) - min(us)) // 1000 AS elapsed,
        count(*) FILTER (event_type = 'LLM_REQUEST') AS llm_calls_in_turn,
        count(*) FILTER (event_type = 'TOOL_COMPLETED') AS tools_in_turn,
        count(*) FILTER (is_error) AS errors_in_turn,
        sum(CASE WHEN event_type = 'LLM_RESPONSE' THEN total_ms ELSE 0 END)::BIGINT AS in_models,
        sum(CASE WHEN event_type = 'TOOL_COMPLETED' THEN total_ms ELSE 0 END)::BIGINT AS in_tools,
        sum(call_tokens) AS own_tokens, sum(call_cost) AS own_cost,
        min(text_summary) FILTER (event_type = 'USER_MESSAGE_RECEIVED') AS own_question
    FROM @priced_events
    GROUP BY session_id, invocation_id, user_id, in_turn
)
SELECT session_id, invocation_id, user_id,
    CASE WHEN in_turn THEN min(own_question) OVER whole END AS user_query,
    row_number() OVER (
        PARTITION BY session_id ORDER BY turn_start, invocation_id NULLS FIRST, user_id NULLS FIRST) AS turn_index,
    turn_start, turn_end, llm_calls_in_turn, tools_in_turn, errors_in_turn,
    CASE WHEN in_turn THEN sum(own_tokens) OVER whole END::BIGINT AS tokens,
    CASE WHEN in_turn THEN sum(own_cost) OVER whole END AS cost,
    in_models AS total_llm_latency_ms, in_tools AS total_tool_latency_ms, elapsed AS turn_duration_ms,
    CASE WHEN in_models + in_tools IS NOT NULL THEN greatest(elapsed - in_models - in_tools, 0) END AS turn_overhead_ms
FROM per_user
WINDOW whole AS (PARTITION BY session_id, invocation_id)
