SELECT object_name, position::BIGINT AS position, if(position = 1, 'table', 'view') AS kind, 'created' AS outcome,
    row_count
FROM (VALUES
    ('model_pricing', 1, (SELECT count(*) FROM model_pricing)),
    ('session_summary', 2, (SELECT count(*) FROM @session_summary)),
    ('turn_summary', 3, (SELECT count(*) FROM @turn_summary)),
    ('llm_calls', 4, (SELECT count(*) FROM @llm_calls)),
    ('tool_usage', 5, (SELECT count(*) FROM @tool_usage)),
    ('agent_routing', 6, (SELECT count(*) FROM @agent_routing)),
    ('user_intent', 7, (SELECT count(*) FROM @user_intent)),
    ('session_transcript', 8, (SELECT count(*) FROM @session_transcript)),
    ('session_chronology', 9, (SELECT count(*) FROM @session_chronology))
) objects (object_name, position, row_count)
