SELECT selection_id, metric, round(avg(ms)) AS avg_ms, quantile_disc(ms, 0.95) AS p95_ms
FROM (
    SELECT selection_id, unnest(['LLM Reasoning', 'Tool Execution', 'Agent Overhead']) AS metric,
        unnest([total_llm_latency_ms, total_tool_latency_ms, turn_overhead_ms]) AS ms
    FROM saved_selections LEFT JOIN @selected_turns USING (selection_id)
)
GROUP BY ALL
