-- The saved selections, with null where a placeholder passes every row.
SELECT selection_id, range_start, range_end,
    CASE WHEN user_id NOT IN ('Select_User', '--', 'All', '') THEN user_id END AS only_user,
    CASE WHEN session_id NOT IN ('Select_Session', '--', 'All', '') THEN session_id END AS only_session,
    nullif(agent_name, 'All') AS only_agent,
    nullif(tool_name, 'All') AS only_tool
FROM saved_selections
