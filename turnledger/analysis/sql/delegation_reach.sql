-- No shortest path is longer than the number of agents that hand work on.
WITH RECURSIVE edges AS (
    FROM @agent_handoff_edges
), walks (orchestrator, agent, hops, via) AS (
    SELECT root_agent, root_agent, 0::BIGINT, NULL::VARCHAR
    FROM @parsed_events WHERE event_type = 'LLM_REQUEST' AND root_agent IS NOT NULL
    UNION
    SELECT orchestrator, to_agent, hops + 1, from_agent
    FROM walks JOIN edges ON agent = from_agent
    WHERE hops < (SELECT count(DISTINCT from_agent) FROM edges)
)
SELECT * FROM walks QUALIFY row_number() OVER (PARTITION BY orchestrator, agent ORDER BY hops, via) = 1
