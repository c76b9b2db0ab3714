WITH running AS (
    SELECT session_id, event_time, count(*) OVER so_far AS calls,
        sum(ifnull(total_tokens, 0)) OVER so_far AS tokens,
        sum(ifnull(total_tokens, 0)) OVER (PARTITION BY session_id) AS in_all
    FROM @priced_calls
    WHERE session_id IS NOT NULL
    WINDOW so_far AS (PARTITION BY session_id ORDER BY event_time)
)
SELECT session_id, budget, event_time AS breached_at, calls AS calls_at_breach, tokens::BIGINT AS tokens_at_breach,
    (in_all - tokens)::BIGINT AS tokens_after
FROM (SELECT *, unnest([100000, 1000000]::BIGINT[]) AS budget FROM running)
WHERE tokens >= budget
QUALIFY row_number() OVER (PARTITION BY session_id, budget ORDER BY event_time) = 1
