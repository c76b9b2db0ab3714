SELECT request_id, event_time, step_type, actor, duration_ms, message, technical_details, status, error_message
FROM drilldowns JOIN @session_chronology USING (session_id)
WHERE event_time BETWEEN range_start AND range_end
ORDER BY request_id, event_time
