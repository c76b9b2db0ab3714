SELECT selection_id, row_number() OVER (PARTITION BY selection_id ORDER BY last_seen DESC, user_id) AS position,
    user_id, last_seen
FROM (
    SELECT selection_id, user_id, max(session_start) AS last_seen
    FROM @selected_sessions WHERE user_id IS NOT NULL GROUP BY ALL
)
QUALIFY position <= 1000
UNION ALL
SELECT selection_id, 0, 'Select_User', NULL FROM saved_selections
