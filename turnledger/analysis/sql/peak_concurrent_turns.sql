-- Within an hour the peak is reached at the hour's start or at the start of some turn.
WITH turns AS (
    SELECT min(us) AS first_us, max(us) AS last_us FROM @parsed_events WHERE in_turn GROUP BY session_id, invocation_id
), hourly AS (
    SELECT *, 3600000000 * unnest(
        generate_series(floor(first_us / 3600000000)::BIGINT, floor(last_us / 3600000000)::BIGINT)) AS hour_us
    FROM turns
), levels AS (
    SELECT hour_us, count(*) AS running
    FROM (SELECT DISTINCT hour_us, greatest(first_us, hour_us) AS instant FROM hourly) JOIN hourly USING (hour_us)
    WHERE instant BETWEEN first_us AND last_us
    GROUP BY hour_us, instant
)
SELECT to_timestamp(hour_us // 1000000) AS hour_start, count(*) FILTER (first_us >= hour_us) AS started_turns,
    count(*) AS active_turns, peak_turns
FROM hourly JOIN (SELECT hour_us, max(running) AS peak_turns FROM levels GROUP BY hour_us) USING (hour_us)
GROUP BY hour_us, peak_turns
