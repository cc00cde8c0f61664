WITH measured AS (SELECT * FROM ({{json_records}}) WHERE cell_id IS NOT NULL AND market IS NOT NULL)
SELECT *, coalesce(dl_prb_util_p95 > 85, false) AS anomaly_flag
FROM ({{kpi_windows}})
WHERE window_end <= (SELECT max(collection_timestamp) - INTERVAL 10 MINUTE FROM measured)
