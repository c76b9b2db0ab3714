WITH sessions AS (
    SELECT session_id, count(*) FILTER (is_error) AS errors, max(ttft_ms) FILTER (event_type = 'LLM_RESPONSE') AS ttft,
        (max(us) - min(us)) // 1000 AS duration, sum(call_tokens) AS tokens,
        count(DISTINCT [invocation_id, user_id]) AS turns,
        (turns - count(DISTINCT [invocation_id, user_id]) FILTER (is_error)) / turns AS success
    FROM @priced_events
    WHERE session_id IS NOT NULL
    GROUP BY session_id
)
SELECT session_id,
    unnest(['errors', 'max_ttft_ms', 'duration_ms', 'total_tokens', 'success_rate']) AS metric,
    unnest([errors, ttft, duration, tokens, success]::DOUBLE[]) AS value,
    unnest([
        if(errors >= 1, 'red', 'green'),
        CASE WHEN ttft >= 7000 THEN 'red' WHEN ttft >= 3000 THEN 'yellow' WHEN ttft < 3000 THEN 'green' END,
        if(duration >= 30000, 'red', 'green'),
        CASE WHEN tokens >= 1000000 THEN 'red' WHEN tokens < 1000000 THEN 'green' END,
        CASE WHEN success >= 0.95 THEN 'green' WHEN success >= 0.8 THEN 'yellow' ELSE 'red' END
    ]) AS level
FROM sessions
