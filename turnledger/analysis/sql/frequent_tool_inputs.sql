SELECT tool_name, input_args, count(*) AS estimated_starts, (sum(count(*)) OVER ())::BIGINT AS total_starts
FROM @parsed_events
WHERE event_type = 'TOOL_STARTING' AND tool_name IS NOT NULL AND input_args IS NOT NULL
GROUP BY tool_name, input_args
QUALIFY estimated_starts * 200 >= total_starts
