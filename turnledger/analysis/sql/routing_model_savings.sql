WITH intermediate AS (
    SELECT * FROM @priced_calls WHERE in_turn
    QUALIFY event_time < max(event_time) OVER (PARTITION BY session_id, invocation_id)
), offered AS (
    SELECT *, (
        SELECT prices FROM model_pricing prices
        ORDER BY input_cost_per_token + output_cost_per_token, model_version LIMIT 1) AS cheapest
    FROM intermediate
    WHERE listed AND call_cost IS NOT NULL
)
SELECT agent, model, cheapest.model_version AS cheapest_model, count(*) AS calls, sum(call_cost) AS cost_usd,
    sum(prompt_tokens * cheapest.input_cost_per_token + completion_tokens * cheapest.output_cost_per_token)
        AS cheapest_cost_usd
FROM offered
GROUP BY ALL
