WITH timed AS (
    SELECT line_id, raw_line, try_cast(raw_line AS JSON) AS line,
        CASE WHEN regexp_full_match(line ->> '$.timestamp',
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-](0\d|1[0-8]):[0-5]\d)')
            THEN try_cast(line ->> '$.timestamp' AS TIMESTAMPTZ) END AS event_time
    FROM event_lines
), classified AS (
    SELECT line_id, event_time, CASE WHEN event_time IS NOT NULL THEN line END AS event,
        CASE WHEN replace(raw_line, ' ', '') = '' THEN 'blank'
             WHEN json_type(line) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
             WHEN event_time IS NULL THEN 'bad_time' ELSE 'accepted' END AS outcome
    FROM timed
), extracted AS (
    SELECT *,
        [CASE WHEN json_type(node) NOT IN ('OBJECT', 'ARRAY') THEN node ->> '$' END FOR node IN json_extract(event,
            ['$.event_type', '$.session_id', '$.invocation_id', '$.user_id', '$.agent', '$.status', '$.error_message'])
        ] AS scalars,
        [nullif(json_normalize(node)::VARCHAR, 'null') FOR node IN json_extract(event,
            ['$.content', '$.attributes', '$.latency_ms'])] AS texts
    FROM classified
)
SELECT line_id, outcome, event_time, scalars[1] AS event_type, scalars[2] AS session_id, scalars[3] AS invocation_id,
    scalars[4] AS user_id, scalars[5] AS agent, scalars[6] AS status, scalars[7] AS error_message,
    texts[1] AS content, texts[2] AS attributes, texts[3] AS latency_ms
FROM extracted
