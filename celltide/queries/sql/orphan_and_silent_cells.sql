SELECT cell_id, 'orphan' AS finding, NULL::VARCHAR AS market, count(*) AS history_rows,
       min(collection_timestamp) AS first_seen, max(collection_timestamp) AS last_seen
FROM pm_history ANTI JOIN topology USING (cell_id)
WHERE cell_id IS NOT NULL
GROUP BY cell_id
UNION ALL
SELECT cell_id, 'silent', market, 0, NULL, NULL FROM topology ANTI JOIN pm_history USING (cell_id)
