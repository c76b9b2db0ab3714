WITH everything AS (
    FROM @log_with_deliveries
), rebuilt AS (
    WITH agent_events AS (FROM everything) FROM @session_summary
)
SELECT *, CASE
    WHEN NOT EXISTS (
        FROM agent_events logged
        WHERE logged.session_id IS NOT DISTINCT FROM rebuilt.session_id
            AND logged.user_id IS NOT DISTINCT FROM rebuilt.user_id) THEN 'inserted'
    WHEN EXISTS (
        FROM event_deliveries added WHERE added.session_id IS NOT DISTINCT FROM rebuilt.session_id) THEN 'refreshed'
    ELSE 'untouched' END AS change
FROM rebuilt
