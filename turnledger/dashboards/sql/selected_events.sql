-- Each event for each selection whose range holds it; it is chosen if it has the wanted user and session.
SELECT *, (only_user IS NULL OR only_user = user_id) AND (only_session IS NULL OR only_session = session_id) AS chosen
FROM @priced_events JOIN @selection_filters ON event_time BETWEEN range_start AND range_end
