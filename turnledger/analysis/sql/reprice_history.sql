SELECT event_date, model, count(*) AS calls, sum(call_cost) AS old_cost_usd,
    sum(prompt_tokens * ifnull(input_cost_per_token, 0) + completion_tokens * ifnull(output_cost_per_token, 0))
        AS new_cost_usd,
    listed AS was_listed, model_version IS NOT NULL AS is_listed
FROM @priced_calls LEFT JOIN @next_pricing ON model = model_version
GROUP BY ALL
