WITH counted AS (
    SELECT *,
        count(DISTINCT [user_id]) OVER (PARTITION BY session_id) AS session_users,
        count(DISTINCT [user_id]) OVER (PARTITION BY session_id, invocation_id) AS turn_users,
        row_number() OVER (PARTITION BY event_time, event_type, session_id, invocation_id, user_id, agent, status,
                           error_message, content, attributes, latency_ms) AS copy_no
    FROM @priced_events
)
SELECT model, count(*) AS calls, count(*) - count(call_cost) AS uncosted_calls,
    ifnull(sum(call_cost), 0) AS call_usd,
    ifnull(sum(call_cost) FILTER (copy_no > 1), 0) AS repeated_usd,
    ifnull(sum(call_cost) FILTER (session_id IS NULL), 0) AS no_session_usd,
    ifnull(sum(call_cost) FILTER (NOT in_turn), 0) AS no_turn_usd,
    ifnull(sum(call_cost * session_users) FILTER (session_id IS NOT NULL), 0) AS session_view_usd,
    ifnull(sum(call_cost * turn_users) FILTER (in_turn), 0) AS turn_view_usd
FROM counted
WHERE event_type = 'LLM_RESPONSE'
GROUP BY model
