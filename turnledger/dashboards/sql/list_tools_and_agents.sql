SELECT selection_id, list_name,
    row_number() OVER (PARTITION BY selection_id, list_name ORDER BY entry NULLS FIRST) AS position, entry
FROM (
    SELECT selection_id, 'tool' AS list_name, tool_name AS entry FROM @selected_tool_pairs
    UNION
    SELECT selection_id, 'agent', agent FROM @selected_events WHERE chosen AND event_type = 'LLM_RESPONSE'
)
