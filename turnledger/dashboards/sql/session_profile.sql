SELECT request_id,
    row_number() OVER (
        PARTITION BY request_id ORDER BY right(invocation_id, 8) NULLS FIRST, invocation_id, user_id NULLS FIRST
    ) AS position,
    right(invocation_id, 8) AS turn, invocation_id, user_id,
    total_llm_latency_ms AS llm_ms, total_tool_latency_ms AS tool_ms, turn_overhead_ms AS overhead_ms
FROM @requested_sessions JOIN @turn_summary USING (session_id)
