-- Every event with its fields; model responses also have their billed tokens and cost.
SELECT e.*, p.model_version IS NOT NULL AS listed,
    CASE WHEN event_type = 'LLM_RESPONSE' THEN total_tokens END AS call_tokens,
    CASE WHEN event_type = 'LLM_RESPONSE' THEN
        prompt_tokens * ifnull(input_cost_per_token, 0) + completion_tokens * ifnull(output_cost_per_token, 0)
    END AS call_cost
FROM @parsed_events e LEFT JOIN model_pricing p ON e.model = p.model_version
