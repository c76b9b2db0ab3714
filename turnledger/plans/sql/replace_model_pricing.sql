SELECT model_version, n.input_cost_per_token, n.output_cost_per_token,
    CASE
        WHEN o.input_cost_per_token IS NULL THEN 'added'
        WHEN n.input_cost_per_token IS NULL THEN 'dropped'
        WHEN abs(n.input_cost_per_token - o.input_cost_per_token) > 1e-15 THEN 'changed'
        WHEN abs(n.output_cost_per_token - o.output_cost_per_token) > 1e-15 THEN 'changed'
        ELSE 'kept'
    END AS change
FROM @next_pricing n FULL JOIN model_pricing o USING (model_version)
