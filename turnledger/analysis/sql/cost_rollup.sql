SELECT (4 - bit_count(grouping(month, root_agent, agent, model)))::BIGINT AS depth, month, root_agent, agent, model,
    count(*) AS calls, count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users,
    sum(call_tokens)::BIGINT AS total_tokens, sum(call_cost) AS cost_usd
FROM (SELECT *, date_trunc('month', event_date)::DATE AS month FROM @priced_calls)
GROUP BY ROLLUP (month, root_agent, agent, model)
HAVING count(*) > 0
