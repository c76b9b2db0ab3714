-- The entry that counts for each edition and model, as prices per token.
SELECT saved_at, model_version,
    input_usd_per_million / 1000000 AS input_cost_per_token, output_usd_per_million / 1000000 AS output_cost_per_token
FROM price_lists
WHERE replace(model_version, ' ', '') <> ''
    AND isfinite(input_usd_per_million) AND input_usd_per_million >= 0
    AND isfinite(output_usd_per_million) AND output_usd_per_million >= 0
QUALIFY entry_id = max(entry_id) OVER (PARTITION BY saved_at, model_version)
