SELECT cell_id, strftime(collection_timestamp, '%Y-%m') AS month, count(*) AS record_count,
       min(collection_timestamp) AS first_time, max(collection_timestamp) AS last_time
FROM pm_history
WHERE cell_id IS NOT NULL AND collection_timestamp IS NOT NULL
GROUP BY ALL
