SELECT DISTINCT * FROM @parsed_events
