SELECT tool_name, count(*) AS results, sum(bytes)::BIGINT AS total_bytes, max(bytes) AS max_bytes,
    quantile_disc(bytes, 0.5) AS p50_bytes, quantile_disc(bytes, 0.95) AS p95_bytes
FROM (SELECT *, strlen(output_result) AS bytes FROM @parsed_events)
WHERE event_type = 'TOOL_COMPLETED' AND tool_name IS NOT NULL AND bytes IS NOT NULL
GROUP BY tool_name
