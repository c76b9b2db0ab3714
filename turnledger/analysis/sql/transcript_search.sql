SELECT term, session_id, count(*) FILTER (speaker = 'Human') AS human_hits,
    count(*) FILTER (speaker = 'Agent') AS agent_hits, min(event_time) AS first_hit, max(event_time) AS last_hit
FROM (SELECT *, unnest(['refund', 'talk to a person', 'could not', 'prüfen', '[1]']) AS term FROM @session_transcript)
WHERE contains(lower(message), term)
GROUP BY term, session_id
