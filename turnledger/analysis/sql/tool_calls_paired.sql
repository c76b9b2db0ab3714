WITH named AS (
    SELECT * FROM @distinct_events WHERE in_turn AND tool_name IS NOT NULL
), starts AS (
    SELECT *, row_number() OVER (
        PARTITION BY session_id, invocation_id, tool_name ORDER BY event_time, input_args NULLS FIRST) AS call_no
    FROM named WHERE event_type = 'TOOL_STARTING'
), completions AS (
    SELECT *, row_number() OVER (
        PARTITION BY session_id, invocation_id, tool_name
        ORDER BY event_time, status NULLS FIRST, total_ms NULLS FIRST) AS call_no
    FROM named WHERE event_type = 'TOOL_COMPLETED'
)
SELECT session_id, invocation_id, tool_name, call_no, starts.event_time AS started_at,
    completions.event_time AS completed_at, starts.input_args, completions.status, completions.total_ms AS latency_ms
FROM starts JOIN completions USING (session_id, invocation_id, tool_name, call_no)
