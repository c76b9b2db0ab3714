SELECT selection_id, turn_duration_ms // 1000 * 1000 AS bucket_start_ms, count(*) AS turns
FROM @selected_turns
GROUP BY ALL
