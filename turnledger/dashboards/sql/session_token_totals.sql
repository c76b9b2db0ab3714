SELECT request_id, (sum(total_tokens) FILTER (event_time BETWEEN range_start AND range_end))::BIGINT AS session_tokens
FROM drilldowns LEFT JOIN @priced_calls USING (session_id)
GROUP BY ALL
