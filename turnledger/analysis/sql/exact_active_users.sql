-- The figures that rolling_active_users estimates.
WITH dated AS (
    SELECT make_timestamp(epoch_us(event_time))::DATE AS event_date, user_id, session_id FROM agent_events
)
SELECT day, count(*) FILTER (event_date = day) AS events,
    count(DISTINCT user_id) FILTER (event_date = day) AS daily_users,
    count(DISTINCT user_id) AS weekly_users, count(DISTINCT session_id) AS weekly_sessions
FROM (SELECT DISTINCT event_date AS day FROM dated) JOIN dated ON event_date BETWEEN day - 6 AND day
GROUP BY day
