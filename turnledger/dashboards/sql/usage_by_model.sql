SELECT *,
    row_number() OVER (PARTITION BY selection_id ORDER BY total_tokens DESC NULLS LAST, model NULLS FIRST) AS position
FROM (
    SELECT selection_id, model, sum(call_tokens)::BIGINT AS total_tokens, sum(call_cost) AS total_cost_usd
    FROM @selected_events WHERE chosen AND event_type = 'LLM_RESPONSE' GROUP BY ALL
)
