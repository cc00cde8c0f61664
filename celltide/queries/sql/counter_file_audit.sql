SELECT file_path, split_part(file_path, '/', 1) AS month_folder, strlen(file_text) AS size_bytes,
       coalesce(records, 0) AS records, first_time, last_time,
       regexp_matches(file_text, '</measCollecFile>\s*$') AS is_complete,
       nullif(first(file_path) OVER (PARTITION BY file_text ORDER BY arrived_at, file_path),
              file_path) AS copy_of
FROM counter_files
LEFT JOIN (
    SELECT file_path, count(*) AS records, min(collection_timestamp) AS first_time,
           max(collection_timestamp) AS last_time
    FROM ({{counter_records}}) GROUP BY ALL
) USING (file_path)
