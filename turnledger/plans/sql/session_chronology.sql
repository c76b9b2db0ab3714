-- The captions that the trace shows for each event type.
WITH captions (event_type, step_type) AS (VALUES
    ('USER_MESSAGE_RECEIVED', '👤 Human Input'),
    ('TOOL_STARTING', '🔧 Tool Starting'),
    ('TOOL_COMPLETED', '✅ Tool Execution Result'),
    ('LLM_REQUEST', '🧠 Agent Reasoning (Start)'),
    ('LLM_RESPONSE', '🗣️ Agent Output'),
    ('AGENT_STARTING', '🔀 Sub-Agent Routing'),
    ('AGENT_COMPLETED', '🏁 Sub-Agent Completed')
), steps AS (
    SELECT *, coalesce(tool_name, agent, root_agent, 'System') AS actor,
        event_type IN ('LLM_RESPONSE', 'AGENT_COMPLETED') AS is_output
    FROM @parsed_events JOIN captions USING (event_type)
)
SELECT event_time, session_id, user_id, invocation_id, event_type, step_type, actor,
    ifnull(total_ms, 0) AS duration_ms, status, error_message,
    CASE WHEN is_output THEN answer_text WHEN event_type = 'USER_MESSAGE_RECEIVED' THEN user_text END AS message,
    CASE event_type
        WHEN 'TOOL_STARTING' THEN ifnull(input_args, content_json)
        WHEN 'TOOL_COMPLETED' THEN ifnull(output_result, content_json)
        WHEN 'LLM_REQUEST' THEN printf('🧠 Inference started (%s)', actor)
        ELSE if(is_output AND agent <> root_agent AND actor <> root_agent, content_json, NULL)
    END AS technical_details,
    ifnull(content_json, '(No data)') AS full_details
FROM steps
