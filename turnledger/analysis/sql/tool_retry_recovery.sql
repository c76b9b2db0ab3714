-- Failures belong to one streak when the same success, or none, is the next after them.
WITH attempts AS (
    SELECT *, min(CASE WHEN NOT is_error THEN us END) OVER (
        PARTITION BY session_id, invocation_id, tool_name ORDER BY us DESC) AS next_success_us
    FROM @distinct_events
    WHERE event_type IN ('TOOL_COMPLETED', 'TOOL_ERROR') AND in_turn AND tool_name IS NOT NULL
), streaks AS (
    SELECT tool_name, count(*) AS length, (next_success_us - min(us)) // 1000 AS recovery_ms
    FROM attempts WHERE is_error
    GROUP BY session_id, invocation_id, tool_name, next_success_us
)
SELECT tool_name, attempts, ifnull(sum(length), 0)::BIGINT AS failures, count(length) AS streaks,
    count(recovery_ms) AS recovered_streaks, ifnull(max(length), 0) AS longest_streak,
    avg(recovery_ms) AS avg_recovery_ms
FROM (SELECT tool_name, count(*) AS attempts FROM attempts GROUP BY tool_name) LEFT JOIN streaks USING (tool_name)
GROUP BY tool_name, attempts
