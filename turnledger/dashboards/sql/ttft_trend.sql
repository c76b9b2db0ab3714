SELECT selection_id, event_time, ttft_ms
FROM @selected_events
WHERE chosen AND event_type = 'LLM_RESPONSE'
ORDER BY selection_id, event_time
