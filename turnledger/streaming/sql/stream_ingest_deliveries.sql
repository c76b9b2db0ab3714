SELECT DISTINCT *, make_timestamp(epoch_us(event_time))::DATE AS event_date,
    (epoch_us(published_at) - epoch_us(event_time)) // 1000 AS lag_ms, lag_ms > 3600000 AS late
FROM event_deliveries
