WITH parsed AS (FROM @parsed_events)
SELECT done.event_time, begun.session_id, invocation_id, begun.user_id, begun.agent, tool_name,
    done.status, done.error_message, done.total_ms AS latency_ms, begun.input_args, done.output_result
FROM parsed begun JOIN parsed done USING (invocation_id, tool_name)
WHERE begun.event_type = 'TOOL_STARTING' AND done.event_type = 'TOOL_COMPLETED'
