SELECT selection_id,
    row_number() OVER (
        PARTITION BY selection_id ORDER BY session_start DESC, session_id NULLS FIRST, user_id NULLS FIRST
    ) AS position,
    * EXCLUDE (selection_id)
FROM (
    SELECT selection_id, session_id, user_id, sum(call_cost) AS total_cost_usd, min(event_time) AS session_start,
        sum(prompt_tokens)::BIGINT AS input_tokens, sum(completion_tokens)::BIGINT AS output_tokens,
        sum(call_tokens)::BIGINT AS total_tokens
    FROM @selected_events WHERE chosen AND event_type = 'LLM_RESPONSE' GROUP BY ALL
)
QUALIFY position <= 20
