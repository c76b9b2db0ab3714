SELECT *, row_number() OVER (PARTITION BY selection_id ORDER BY calls DESC, agent NULLS FIRST, tool_name) AS position
FROM (
    SELECT selection_id, agent, tool_name, count(*) AS calls, avg(latency_ms) AS avg_ms
    FROM @selected_tool_pairs
    WHERE (only_agent IS NULL OR only_agent = agent) AND (only_tool IS NULL OR only_tool = tool_name)
    GROUP BY ALL
)
