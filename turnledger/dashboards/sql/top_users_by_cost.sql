SELECT selection_id,
    row_number() OVER (PARTITION BY selection_id ORDER BY round(cost_usd, 9) DESC NULLS LAST, user_id) AS position,
    * EXCLUDE (selection_id)
FROM (
    SELECT selection_id, user_id, count(DISTINCT session_id) AS sessions,
        sum(session_total_tokens)::BIGINT AS total_tokens, sum(session_total_cost_usd) AS cost_usd
    FROM @selected_sessions WHERE user_id IS NOT NULL GROUP BY ALL
)
QUALIFY position <= 10
