WITH paused AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER in_order > 30 * 60 * 1000000 AS after_pause
    FROM agent_events
    WHERE session_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY session_id ORDER BY event_time)
)
SELECT session_id, min(event_time) AS burst_start, max(event_time) AS burst_end, count(*) AS events,
    count(*) FILTER (event_type = 'USER_MESSAGE_RECEIVED') AS questions, count(*) FILTER (status = 'ERROR') AS errors
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY session_id ORDER BY event_time) AS burst FROM paused)
GROUP BY session_id, burst
