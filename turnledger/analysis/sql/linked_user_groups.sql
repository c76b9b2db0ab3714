WITH RECURSIVE members AS (
    SELECT DISTINCT user_id, session_id FROM agent_events WHERE user_id IS NOT NULL
), links AS (
    SELECT DISTINCT one.user_id, other.user_id AS neighbour FROM members one JOIN members other USING (session_id)
), reachable (user_id, origin) AS (
    SELECT user_id, user_id FROM members
    UNION
    SELECT neighbour, origin FROM reachable JOIN links USING (user_id) WHERE origin < neighbour
), grouped AS (
    SELECT user_id, min(origin) AS group_id FROM reachable GROUP BY user_id
)
SELECT *
FROM grouped
JOIN (
    SELECT group_id, count(DISTINCT user_id) AS group_users, count(DISTINCT session_id) AS group_sessions
    FROM grouped JOIN members USING (user_id) GROUP BY group_id
) USING (group_id)
