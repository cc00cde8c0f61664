WITH keyed AS (
    SELECT 'topology' AS table_name, cell_id AS a, '' AS b FROM topology
    UNION ALL SELECT 'cell_neighbors', cell_id, neighbor_cell_id FROM cell_neighbors
    UNION ALL SELECT 'events_calendar', event_id, '' FROM events_calendar
    UNION ALL SELECT 'pm_history', cell_id, collection_timestamp::VARCHAR FROM pm_history
)
SELECT tables.table_name,
       count(keyed.table_name) AS row_count,
       row_count - count(a || b) AS null_key_rows,
       count(DISTINCT (a, b)) FILTER (a || b IS NOT NULL) AS distinct_keys,
       row_count - null_key_rows - distinct_keys AS repeated_key_rows
FROM (VALUES ('topology'), ('cell_neighbors'), ('events_calendar'), ('pm_history'))
    AS tables(table_name)
LEFT JOIN keyed ON keyed.table_name = tables.table_name
GROUP BY tables.table_name
