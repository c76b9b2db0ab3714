SELECT request_id, row_number() OVER replay AS line_no, event_time, speaker, message,
    (epoch_us(event_time) - lag(epoch_us(event_time)) OVER replay) // 1000 AS duration_ms
FROM drilldowns JOIN @session_transcript USING (session_id)
WHERE event_time BETWEEN range_start AND range_end
WINDOW replay AS (PARTITION BY request_id ORDER BY event_time, speaker DESC, message NULLS FIRST)
