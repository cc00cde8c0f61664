-- Measurements that features are built from.
SELECT * FROM pm_history
WHERE NOT is_outage AND cell_id IS NOT NULL AND collection_timestamp IS NOT NULL
