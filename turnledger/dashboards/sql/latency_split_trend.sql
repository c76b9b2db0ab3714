SELECT selection_id, session_id, invocation_id, user_id, turn_start, turn_duration_ms AS duration_ms,
    total_llm_latency_ms AS llm_ms, total_tool_latency_ms AS tool_ms, turn_overhead_ms AS overhead_ms
FROM @selected_turns
ORDER BY selection_id, turn_start
