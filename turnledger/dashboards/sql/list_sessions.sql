SELECT selection_id,
    row_number() OVER (PARTITION BY selection_id ORDER BY last_seen DESC, session_id NULLS FIRST) AS position,
    session_id, last_seen
FROM (
    SELECT selection_id, session_id, max(event_time) AS last_seen
    FROM @selected_events WHERE only_user IS NULL OR only_user = user_id GROUP BY ALL
)
QUALIFY position <= 1000
UNION ALL
SELECT selection_id, 0, 'Select_Session', NULL FROM saved_selections
