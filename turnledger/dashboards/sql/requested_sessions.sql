SELECT request_id, session_id FROM drilldowns WHERE session_id NOT IN ('Select_Session', '--', 'All')
