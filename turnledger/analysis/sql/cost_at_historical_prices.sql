WITH dated AS (
    SELECT *, (SELECT max(saved_at) FROM price_lists WHERE saved_at <= event_time) AS edition FROM @priced_calls
)
SELECT edition AS saved_at, model, count(model_version) > 0 AS listed, count(*) AS calls,
    sum(prompt_tokens * ifnull(input_cost_per_token, 0) + completion_tokens * ifnull(output_cost_per_token, 0))
        AS cost_usd
FROM dated LEFT JOIN @edition_prices prices ON edition = prices.saved_at AND model = model_version
GROUP BY edition, model
