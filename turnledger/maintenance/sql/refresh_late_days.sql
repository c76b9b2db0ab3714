WITH everything AS (
    FROM @log_with_deliveries
), rebuilt AS (
    WITH agent_events AS (FROM everything) FROM @materialize_daily_layer
), added AS (
    SELECT make_timestamp(epoch_us(event_time))::DATE AS event_date, count(DISTINCT message_id) AS messages,
        count(DISTINCT make_timestamp(epoch_us(published_at))::DATE) AS batches
    FROM event_deliveries GROUP BY ALL
)
SELECT event_date, events, sessions, total_tokens, cost_usd, ifnull(messages, 0) AS added_events,
    ifnull(batches, 0) AS rewrites
FROM rebuilt LEFT JOIN added USING (event_date)
