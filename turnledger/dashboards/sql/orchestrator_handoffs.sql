SELECT *,
    row_number() OVER (PARTITION BY selection_id ORDER BY requests DESC, assigned_specialist NULLS FIRST) AS position
FROM (
    SELECT selection_id, agent AS assigned_specialist, count(*) AS requests
    FROM @selected_events
    WHERE chosen AND event_type = 'LLM_REQUEST' AND (only_agent IS NULL OR only_agent = agent)
    GROUP BY ALL
)
