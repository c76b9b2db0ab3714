SELECT selection_id,
    row_number() OVER (PARTITION BY selection_id ORDER BY avg_latency DESC NULLS LAST, tool_name) AS position,
    tool_name, avg_latency
FROM (
    SELECT selection_id, tool_name, avg(latency_ms) AS avg_latency
    FROM @selected_tool_pairs WHERE only_tool IS NULL OR only_tool = tool_name GROUP BY ALL
)
QUALIFY position <= 10
