SELECT *,
    row_number() OVER (PARTITION BY selection_id ORDER BY total_tokens DESC NULLS LAST, agent NULLS FIRST) AS position
FROM (
    SELECT selection_id, agent, sum(call_tokens)::BIGINT AS total_tokens
    FROM @selected_events WHERE chosen AND event_type = 'LLM_RESPONSE' GROUP BY ALL
)
