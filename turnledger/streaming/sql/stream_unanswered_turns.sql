WITH marked AS (
    SELECT *, min(event_time) FILTER (event_type = 'USER_MESSAGE_RECEIVED') OVER (
        PARTITION BY session_id, invocation_id) AS asked_at
    FROM agent_events WHERE session_id IS NOT NULL AND invocation_id IS NOT NULL
), turns AS (
    SELECT session_id, invocation_id, asked_at,
        min(event_time) FILTER (event_type = 'LLM_RESPONSE' AND event_time >= asked_at) AS first_response_at
    FROM marked GROUP BY session_id, invocation_id, asked_at
)
SELECT *, if(first_response_at IS NULL, 'never', 'slow') AS state
FROM turns
WHERE (first_response_at IS NULL OR first_response_at > asked_at + INTERVAL 10 SECONDS)
    AND asked_at + INTERVAL 10 SECONDS < (SELECT max(event_time) FROM agent_events)
