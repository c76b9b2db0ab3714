-- Every model call with the least prompt of its turn, or else its own.
SELECT *, coalesce(
    CASE WHEN in_turn THEN min(any_prompt) OVER (PARTITION BY session_id, invocation_id) END, own_prompt) AS prompt
FROM @priced_events
WHERE event_type IN ('LLM_REQUEST', 'LLM_RESPONSE')
QUALIFY event_type = 'LLM_RESPONSE'
