SELECT model, count(*) AS calls, count(DISTINCT session_id) AS sessions, sum(prompt_tokens)::BIGINT AS prompt_tokens,
    sum(completion_tokens)::BIGINT AS completion_tokens, sum(total_tokens)::BIGINT AS total_tokens,
    min(event_time) AS first_seen, max(event_time) AS last_seen
FROM @priced_calls
WHERE NOT listed
GROUP BY model
