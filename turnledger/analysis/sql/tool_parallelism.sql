WITH runs AS (
    SELECT session_id, invocation_id, total_ms, us - total_ms::HUGEINT * 1000 AS from_us, us AS to_us
    FROM @distinct_events WHERE event_type = 'TOOL_COMPLETED' AND in_turn AND total_ms > 0
), swept AS (
    SELECT *, greatest(0, to_us - greatest(from_us, max(to_us) OVER (
        PARTITION BY session_id, invocation_id ORDER BY from_us
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))) AS new_us
    FROM runs
)
SELECT session_id, invocation_id, count(*) AS tool_calls, sum(total_ms)::BIGINT AS summed_ms,
    max(total_ms) AS longest_ms, (sum(new_us) // 1000)::BIGINT AS waited_ms,
    waited_ms - longest_ms AS possible_saving_ms
FROM swept
GROUP BY session_id, invocation_id
HAVING count(*) >= 2
