WITH links AS (
    SELECT DISTINCT selection_id, session_id, range_start, range_end
    FROM @recent_sessions JOIN @selection_filters USING (selection_id)
    WHERE session_id IS NOT NULL
), spoken AS (
    SELECT selection_id, session_id, count(*) FILTER (event_time BETWEEN range_start AND range_end) AS messages
    FROM links LEFT JOIN @session_transcript USING (session_id) GROUP BY ALL
), traced AS (
    SELECT selection_id, session_id, count(*) FILTER (event_time BETWEEN range_start AND range_end) AS trace_steps,
        count(*) FILTER (event_time BETWEEN range_start AND range_end AND status = 'ERROR') AS error_steps
    FROM links LEFT JOIN @session_chronology USING (session_id) GROUP BY ALL
), billed AS (
    SELECT selection_id, session_id,
        (sum(total_tokens) FILTER (event_time BETWEEN range_start AND range_end))::BIGINT AS call_tokens,
        max(prompt_tokens) AS peak_context_tokens
    FROM links LEFT JOIN @priced_calls USING (session_id) GROUP BY ALL
), slowest AS (
    SELECT session_id, turn_duration_ms AS slowest_turn_ms, invocation_id AS slowest_invocation_id
    FROM @turn_summary
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY turn_duration_ms DESC, invocation_id NULLS FIRST) = 1
)
SELECT *
FROM spoken
JOIN traced USING (selection_id, session_id)
JOIN billed USING (selection_id, session_id)
JOIN slowest USING (session_id)
