SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY last_seen DESC, session_id NULLS FIRST) AS position,
    session_id, last_seen
FROM (
    SELECT request_id, agent_events.session_id, max(event_time) AS last_seen
    FROM drilldowns JOIN agent_events USING (user_id)
    WHERE user_id NOT IN ('Select_User', '--', 'All') AND event_time BETWEEN range_start AND range_end
    GROUP BY ALL
)
QUALIFY position <= 1000
UNION ALL
SELECT request_id, 0, 'Select_Session', NULL FROM drilldowns
