SELECT *, row_number() OVER ranked AS position,
    sum(cost_usd) OVER ranked / nullif(sum(cost_usd) OVER (), 0) AS cumulative_share
FROM (
    SELECT user_id, count(*) AS calls, ifnull(sum(call_cost), 0) AS cost_usd
    FROM @priced_calls WHERE user_id IS NOT NULL GROUP BY user_id
)
WINDOW ranked AS (ORDER BY round(cost_usd, 9) DESC, user_id)
