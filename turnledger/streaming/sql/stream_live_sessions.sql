SELECT session_id, min(event_time) AS session_start, max(event_time) AS last_seen, count(*) AS events,
    count(DISTINCT invocation_id) AS turns, count(*) FILTER (is_error) AS errors,
    sum(call_tokens)::BIGINT AS total_tokens, sum(call_cost) AS cost_usd,
    first(event_type ORDER BY event_time DESC, event_type DESC NULLS LAST) AS last_event_type
FROM @priced_events
WHERE session_id IS NOT NULL
GROUP BY session_id
