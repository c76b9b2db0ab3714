WITH checked AS (
    SELECT make_timestamp(epoch_us(event_time))::DATE AS event_date, MAP {
        'bad_content': NOT json_valid(content),
        'bad_attributes': NOT json_valid(attributes),
        'bad_latency': NOT json_valid(latency_ms),
        'bad_number': list_bool_or([
            json_type(node) NOT IN ('OBJECT', 'ARRAY', 'NULL')
                AND NOT (regexp_full_match(node ->> '$', '-?[0-9]+') AND try_cast(node ->> '$' AS BIGINT) IS NOT NULL)
            FOR node IN list_concat(
                json_extract(try_cast(attributes AS JSON) -> '$.usage_metadata',
                    ['$.prompt_token_count', '$.candidates_token_count', '$.total_token_count']),
                json_extract(try_cast(latency_ms AS JSON), ['$.total_ms', '$.time_to_first_token_ms']))]),
        'no_session': session_id IS NULL,
        'no_turn': invocation_id IS NULL,
        'no_user': user_id IS NULL,
        'other_type': ifnull(event_type, '') NOT IN ('USER_MESSAGE_RECEIVED', 'LLM_REQUEST', 'LLM_RESPONSE',
            'TOOL_STARTING', 'TOOL_COMPLETED', 'AGENT_STARTING', 'AGENT_COMPLETED'),
        'repeated_row': row_number() OVER (PARTITION BY event) > 1
    } AS broken
    FROM agent_events event
)
SELECT event_date, rule, count(*) AS events, count(*) FILTER (is_broken) AS violations,
    rule = 'bad_number' AND violations > 0 AS blocking
FROM (SELECT event_date, unnest(map_keys(broken)) AS rule, unnest(map_values(broken)) AS is_broken FROM checked)
GROUP BY event_date, rule
