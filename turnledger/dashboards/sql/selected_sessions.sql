SELECT *, (only_user IS NULL OR only_user = user_id) AND (only_session IS NULL OR only_session = session_id) AS chosen
FROM @session_summary JOIN @selection_filters ON session_start BETWEEN range_start AND range_end
