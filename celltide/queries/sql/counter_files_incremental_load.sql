SELECT file_path, CASE WHEN arrived_at < '2025-10-01 12:00' THEN 1 ELSE 2 END AS run_number,
       count(*) FILTER (outcome = 'clean') AS curated_rows,
       count(*) FILTER (outcome <> 'clean') AS quarantined_rows,
       count(*) FILTER (outcome = 'clean' AND t.cell_id IS NULL) AS unknown_cell_rows
FROM counter_files
LEFT JOIN ({{counter_records}}) AS r USING (file_path)
LEFT JOIN topology AS t ON t.cell_id = r.cell_id
GROUP BY ALL
