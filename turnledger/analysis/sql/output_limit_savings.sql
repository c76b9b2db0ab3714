SELECT model, output_limit, count(*) AS calls, count(*) FILTER (completion_tokens > output_limit) AS cut_calls,
    sum(greatest(completion_tokens - output_limit, 0))::BIGINT AS saved_tokens,
    ifnull(sum(greatest(completion_tokens - output_limit, 0) * output_cost_per_token)
        FILTER (prompt_tokens IS NOT NULL), 0) AS saved_usd
FROM (SELECT *, unnest([256, 512, 1024]::BIGINT[]) AS output_limit FROM @priced_calls)
LEFT JOIN model_pricing ON model = model_version
WHERE completion_tokens IS NOT NULL
GROUP BY model, output_limit
