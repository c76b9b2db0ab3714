WITH parsed AS (FROM @parsed_events)
SELECT begun.session_id, invocation_id, begun.agent, tool_name, begun.event_time AS started_at,
    done.event_time AS completed_at, done.status, done.total_ms AS latency_ms
FROM parsed begun JOIN parsed done USING (invocation_id, tool_name)
WHERE begun.event_type = 'TOOL_STARTING' AND done.event_type = 'TOOL_COMPLETED'
    AND done.us - begun.us BETWEEN 0 AND 10 * 60 * 1000000
