SELECT event_time, session_id, user_id, invocation_id, root_agent AS orchestrator, agent AS assigned_specialist,
    event_type
FROM @parsed_events
WHERE event_type = 'LLM_REQUEST' OR event_type = 'AGENT_COMPLETED'
