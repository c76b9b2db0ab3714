-- The moves of the chain behind the error risk; a null next step ends the turn, in failure if is_error.
WITH steps AS (
    SELECT *, coalesce(tool_name, agent, root_agent, 'System') AS actor
    FROM @distinct_events WHERE in_turn AND event_type IS NOT NULL
), walked AS (
    SELECT event_type, actor, is_error,
        if(is_error, NULL, lead(event_type) OVER walk) AS next_event_type,
        if(is_error, NULL, lead(actor) OVER walk) AS next_actor,
        sum(is_error::INT) OVER (walk ROWS UNBOUNDED PRECEDING) - is_error::INT AS errors_before
    FROM steps
    WINDOW walk AS (PARTITION BY session_id, invocation_id ORDER BY event_time, event_type, actor, is_error DESC)
)
SELECT * EXCLUDE (errors_before), count(*) AS moves FROM walked WHERE errors_before = 0 GROUP BY ALL
