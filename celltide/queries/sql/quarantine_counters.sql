SELECT r.* EXCLUDE (file_path, enb_id, outcome), carrier_band AS frequency_band, r.enb_id,
       CASE outcome
           WHEN 'null_cell' THEN 'CRITICAL: Null cell_id'
           WHEN 'bad_cell' THEN 'FORMAT: Invalid cell_id structure'
           WHEN 'load_range' THEN 'ANOMALY: PRB utilization out of logical bounds'
           WHEN 'availability_range' THEN 'ANOMALY: Availability out of logical bounds'
           ELSE 'NULL: missing metric'
       END AS dq_failure_reason
FROM ({{counter_records}}) AS r LEFT JOIN topology USING (cell_id)
WHERE outcome <> 'clean'
