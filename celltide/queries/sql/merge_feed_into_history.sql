WITH winners AS (
    SELECT * EXCLUDE (message_id, arrived_at) FROM ({{json_records}})
    WHERE cell_id IS NOT NULL AND collection_timestamp IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cell_id, collection_timestamp ORDER BY arrived_at DESC, message_id DESC)
)
SELECT * EXCLUDE (load_ts), 'kept' AS merge_action
FROM pm_history ANTI JOIN winners USING (cell_id, collection_timestamp)
UNION ALL
SELECT *, 'updated' FROM winners SEMI JOIN pm_history USING (cell_id, collection_timestamp)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN pm_history USING (cell_id, collection_timestamp)
