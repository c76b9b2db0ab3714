SELECT event_date, count(*) AS events, count(DISTINCT session_id) AS sessions, count(*) FILTER (is_error) AS errors,
    count(*) FILTER (event_type = 'LLM_RESPONSE') AS calls, sum(call_tokens)::BIGINT AS total_tokens,
    sum(call_cost) AS cost_usd
FROM @priced_events
GROUP BY event_date
