SELECT *, if(errors >= 1 OR max_ttft_ms >= 7000, 'red', 'yellow') AS level
FROM (
    SELECT hour_start, agent, count(*) AS events, count(*) FILTER (is_error) AS errors,
        max(ttft_ms) FILTER (event_type = 'LLM_RESPONSE') AS max_ttft_ms
    FROM @parsed_events GROUP BY hour_start, agent
)
WHERE errors >= 1 OR max_ttft_ms >= 3000
