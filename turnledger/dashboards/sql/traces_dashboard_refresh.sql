SELECT request_id, user_id, session_id, session_duration_ms, total_llm_calls, total_tools_executed AS total_tool_calls
FROM @requested_sessions JOIN @session_summary USING (session_id)
