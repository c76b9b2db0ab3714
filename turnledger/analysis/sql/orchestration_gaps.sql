WITH RECURSIVE instants AS (
    SELECT session_id, invocation_id, event_time,
        row_number() OVER (PARTITION BY session_id, invocation_id ORDER BY event_time) AS number,
        count(*) FILTER (is_start) AS starts,
        count(*) FILTER (NOT is_start AND event_type <> 'USER_MESSAGE_RECEIVED') AS ends,
        bool_or(event_type = 'USER_MESSAGE_RECEIVED') AS asked,
        max(event_type) FILTER (NOT is_start) AS outcome,
        min(event_type) FILTER (is_start) AS before_event,
        first(agent ORDER BY event_type, agent NULLS FIRST) FILTER (is_start) AS agent
    FROM (SELECT DISTINCT *, event_type IN ('LLM_REQUEST', 'TOOL_STARTING') AS is_start FROM agent_events)
    WHERE session_id IS NOT NULL AND invocation_id IS NOT NULL AND (is_start OR event_type IN (
        'USER_MESSAGE_RECEIVED', 'LLM_RESPONSE', 'LLM_ERROR', 'TOOL_COMPLETED', 'TOOL_ERROR'))
    GROUP BY session_id, invocation_id, event_time
), walked AS (
    SELECT *, greatest(starts - ends, 0) AS still_open FROM instants WHERE number = 1
    UNION ALL
    SELECT later.*, greatest(still_open + later.starts - later.ends, 0)
    FROM walked JOIN instants later ON later.session_id = walked.session_id
        AND later.invocation_id = walked.invocation_id AND later.number = walked.number + 1
), gaps AS (
    SELECT later.agent, walked.outcome AS after_event, later.before_event,
        epoch_us(later.event_time) - epoch_us(walked.event_time) AS gap_us
    FROM walked JOIN instants later USING (session_id, invocation_id)
    WHERE later.number = walked.number + 1 AND still_open = 0
        AND later.starts >= greatest(later.ends, 1) AND NOT later.asked
)
SELECT agent, after_event, before_event, count(*) AS gaps, (sum(gap_us) // 1000)::BIGINT AS total_ms,
    avg(gap_us) / 1000 AS avg_ms, max(gap_us) // 1000 AS max_ms
FROM gaps
GROUP BY ALL
