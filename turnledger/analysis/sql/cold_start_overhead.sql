SELECT make_timestamp(epoch_us(turn_start))::DATE AS day,
    CASE WHEN idle_us IS NULL THEN 'first' WHEN idle_us < 0 THEN 'overlapping'
         WHEN idle_us >= 15 * 60 * 1000000 THEN 'cold' ELSE 'warm' END AS start_kind,
    count(*) AS turns, avg(turn_overhead_ms) AS avg_overhead_ms, max(turn_overhead_ms) AS max_overhead_ms,
    avg(idle_us // 1000) FILTER (idle_us >= 0) AS avg_idle_ms
FROM (
    SELECT *, epoch_us(turn_start) - max(epoch_us(turn_end)) OVER (
        PARTITION BY session_id ORDER BY turn_index ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS idle_us
    FROM @turn_summary WHERE session_id IS NOT NULL AND invocation_id IS NOT NULL
)
GROUP BY ALL
