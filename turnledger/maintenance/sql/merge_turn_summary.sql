WITH everything AS (
    FROM @log_with_deliveries
), rebuilt AS (
    WITH agent_events AS (FROM everything) FROM @turn_summary
)
SELECT rebuilt.*, earlier.turn_index AS previous_turn_index
FROM rebuilt
LEFT JOIN @turn_summary earlier
    ON earlier.session_id IS NOT DISTINCT FROM rebuilt.session_id
    AND earlier.invocation_id IS NOT DISTINCT FROM rebuilt.invocation_id
    AND earlier.user_id IS NOT DISTINCT FROM rebuilt.user_id
