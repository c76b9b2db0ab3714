WITH hours AS (
    SELECT tool_name, hour_start, count(*) AS attempts, count(*) FILTER (is_error) AS errors
    FROM @parsed_events
    WHERE event_type IN ('TOOL_COMPLETED', 'TOOL_ERROR') AND tool_name IS NOT NULL
    GROUP BY tool_name, hour_start
), compared AS (
    SELECT now.*, ifnull(sum(past.attempts), 0)::BIGINT AS baseline_attempts,
        ifnull(sum(past.errors), 0)::BIGINT AS baseline_errors
    FROM hours now
    LEFT JOIN hours past ON now.tool_name = past.tool_name
        AND epoch(now.hour_start) - epoch(past.hour_start) BETWEEN 1 AND 168 * 3600
    WHERE now.errors > 0
    GROUP BY ALL
)
SELECT *,
    errors >= 2 AND baseline_attempts >= 10 AND errors * baseline_attempts >= 3 * baseline_errors * attempts AS spike
FROM compared
