SELECT model, metric, week_start, count(*) AS calls, max(ms) AS max_ms,
    quantile_disc(ms, 0.5) AS p50_ms, quantile_disc(ms, 0.95) AS p95_ms, quantile_disc(ms, 0.99) AS p99_ms
FROM (
    SELECT model, date_trunc('week', event_date)::DATE AS week_start,
        unnest(['ttft', 'total']) AS metric, unnest([ttft_ms, total_ms]) AS ms
    FROM @priced_calls
)
WHERE ms IS NOT NULL
GROUP BY model, metric, ROLLUP (week_start)
