WITH kinds (kind, start_type, end_type) AS (VALUES
    ('tool', 'TOOL_STARTING', 'TOOL_COMPLETED'),
    ('llm', 'LLM_REQUEST', 'LLM_RESPONSE'),
    ('agent', 'AGENT_STARTING', 'AGENT_COMPLETED')
), steps AS (
    SELECT *, bool_or(is_error) OVER (PARTITION BY session_id, invocation_id) AS turn_had_error
    FROM @distinct_events WHERE in_turn
), counted AS (
    SELECT session_id, invocation_id, kind, if(kind = 'tool', tool_name, agent) AS name,
        count(*) FILTER (event_type = start_type) AS started, count(*) FILTER (event_type = end_type) AS completed,
        max(event_time) FILTER (event_type = start_type) AS last_started_at, turn_had_error
    FROM steps JOIN kinds ON event_type IN (start_type, end_type)
    GROUP BY ALL
)
SELECT * FROM counted WHERE started > completed
