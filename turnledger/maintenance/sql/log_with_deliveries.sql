SELECT * FROM agent_events
UNION ALL BY NAME
SELECT DISTINCT ON (message_id) * EXCLUDE (message_id, published_at) FROM event_deliveries
