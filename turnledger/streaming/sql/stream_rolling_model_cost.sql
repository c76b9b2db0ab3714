SELECT hour_start - to_hours(back) AS window_start, hour_start + to_hours(6 - back) AS window_end, model,
    count(*) AS calls, sum(call_tokens)::BIGINT AS total_tokens, sum(call_cost) AS cost_usd
FROM (SELECT *, unnest(range(6)) AS back FROM @priced_calls)
GROUP BY ALL
