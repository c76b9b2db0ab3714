SELECT selection_id, ifnull(errors, 0) AS errors, max_ttft_ms, usd_cost, success_rate
FROM saved_selections
LEFT JOIN (
    SELECT selection_id, count(*) FILTER (is_error) AS errors,
        max(ttft_ms) FILTER (event_type = 'LLM_RESPONSE') AS max_ttft_ms, sum(call_cost) AS usd_cost
    FROM @selected_events WHERE chosen GROUP BY ALL
) USING (selection_id)
LEFT JOIN (
    SELECT selection_id, avg((errors_in_turn = 0)::INT) AS success_rate FROM @selected_turns GROUP BY ALL
) USING (selection_id)
