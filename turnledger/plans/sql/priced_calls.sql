SELECT * FROM @priced_events WHERE event_type = 'LLM_RESPONSE'
