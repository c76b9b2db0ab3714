WITH calls AS (
    SELECT * FROM @tool_calls_paired WHERE input_args IS NOT NULL
), looked_up AS (
    SELECT *, EXISTS (
        FROM calls earlier
        WHERE earlier.tool_name = later.tool_name AND earlier.input_args = later.input_args AND earlier.status = 'OK'
            AND epoch_us(later.started_at) - epoch_us(earlier.completed_at) BETWEEN 1 AND 3600000000) AS avoidable
    FROM calls later
)
SELECT tool_name, count(*) AS calls, count(DISTINCT input_args) AS distinct_inputs,
    count(*) FILTER (avoidable) AS avoidable_calls, ifnull(sum(latency_ms), 0)::BIGINT AS total_ms,
    ifnull(sum(latency_ms) FILTER (avoidable), 0)::BIGINT AS avoidable_ms
FROM looked_up
GROUP BY tool_name
