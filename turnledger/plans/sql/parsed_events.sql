-- Every event with all the fields of its three documents.
WITH documents AS (
    SELECT *, try_cast(content AS JSON) AS c, try_cast(attributes AS JSON) AS a, try_cast(latency_ms AS JSON) AS l
    FROM agent_events
), nodes AS (
    SELECT *,
        [CASE WHEN json_type(node) NOT IN ('OBJECT', 'ARRAY') THEN node ->> '$' END FOR node IN [
            a -> '$.model_version', a -> '$.root_agent_name',
            a -> '$.session_metadata.state.state."user:timezone"',
            c -> '$.tool', c -> '$.text', c -> '$.text_summary', c -> '$.response.text', c -> '$.response'
        ]] AS scalars,
        [CASE WHEN regexp_full_match(node ->> '$', '-?[0-9]+') THEN try_cast(node ->> '$' AS BIGINT) END FOR node IN [
            a -> '$.usage_metadata.prompt_token_count', a -> '$.usage_metadata.candidates_token_count',
            a -> '$.usage_metadata.total_token_count', l -> '$.total_ms', l -> '$.time_to_first_token_ms'
        ]] AS integers,
        [nullif(json_normalize(node)::VARCHAR, 'null') FOR node IN [
            c -> '$.prompt', c -> '$.request.prompt',
            c -> '$.args', c -> '$.arguments', c -> '$.parameters', c -> '$.input',
            c -> '$.result', c -> '$.response', c -> '$.output', c
        ]] AS texts
    FROM documents
)
SELECT * EXCLUDE (c, a, l, scalars, integers, texts),
    epoch_us(event_time) AS us,
    make_timestamp(epoch_us(event_time))::DATE AS event_date,
    to_timestamp(floor(epoch_us(event_time) / 3600000000) * 3600) AS hour_start,
    status IS NOT DISTINCT FROM 'ERROR' AS is_error,
    session_id IS NOT NULL AND invocation_id IS NOT NULL AS in_turn,
    scalars[1] AS model,
    scalars[2] AS root_agent,
    scalars[3] AS user_timezone,
    scalars[4] AS tool_name,
    scalars[6] AS text_summary,
    coalesce(scalars[5], scalars[6]) AS user_text,
    coalesce(scalars[7], scalars[8], scalars[5]) AS answer_text,
    integers[1] AS prompt_tokens,
    integers[2] AS completion_tokens,
    integers[3] AS total_tokens,
    integers[4] AS total_ms,
    integers[5] AS ttft_ms,
    texts[1] AS own_prompt,
    coalesce(texts[1], texts[2]) AS any_prompt,
    coalesce(texts[3], texts[4], texts[5], texts[6]) AS input_args,
    coalesce(texts[7], texts[8], texts[9]) AS output_result,
    texts[8] AS response_json,
    texts[10] AS content_json
FROM nodes
