SELECT *,
    context_tokens - lag(context_tokens IGNORE NULLS) OVER (PARTITION BY session_id ORDER BY turn_index)
        AS growth_tokens
FROM (
    SELECT session_id, turn_index, invocation_id, max(prompt_tokens) AS context_tokens,
        max(completion_tokens) AS response_tokens, sum(total_tokens)::BIGINT AS billable_tokens
    FROM @turn_summary JOIN @priced_calls USING (session_id, invocation_id)
    GROUP BY ALL
)
