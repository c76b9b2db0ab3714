SELECT from_agent, agent AS to_agent, count(*) AS handoffs, count(DISTINCT [session_id, invocation_id]) AS turns,
    count(*) / sum(count(*)) OVER (PARTITION BY from_agent) AS share
FROM (
    SELECT *, lag(agent) OVER (PARTITION BY session_id, invocation_id ORDER BY event_time, agent) AS from_agent
    FROM agent_events
    WHERE event_type = 'LLM_REQUEST' AND session_id IS NOT NULL AND invocation_id IS NOT NULL AND agent IS NOT NULL
)
WHERE from_agent <> agent
GROUP BY from_agent, agent
