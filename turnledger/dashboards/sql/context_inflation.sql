SELECT request_id, turn_index::VARCHAR AS turn, context_tokens, response_tokens, invocation_id
FROM @requested_sessions JOIN @context_growth USING (session_id)
