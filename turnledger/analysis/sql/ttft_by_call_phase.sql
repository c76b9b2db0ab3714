SELECT model, phase, count(*) AS calls, avg(ttft_ms) AS avg_ttft_ms, max(ttft_ms) AS max_ttft_ms,
    count(*) FILTER (total_ms::HUGEINT - ttft_ms IN (0, 1)) AS blocking_calls,
    count(*) FILTER (total_ms::HUGEINT - ttft_ms > 1) AS streamed_calls
FROM (
    SELECT *, CASE
        WHEN event_time = min(event_time) OVER (PARTITION BY session_id) THEN 'initial'
        WHEN event_time = max(event_time) OVER (PARTITION BY session_id, invocation_id) THEN 'final'
        ELSE 'orchestration' END AS phase
    FROM @priced_calls WHERE in_turn
)
GROUP BY model, phase
