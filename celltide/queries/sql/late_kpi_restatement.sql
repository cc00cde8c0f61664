SELECT collection_date, cell_id, market,
       time_bucket(INTERVAL 5 MINUTE, collection_timestamp) AS window_start,
       count(*) FILTER (NOT late) AS on_time_rows, count(*) FILTER (late) AS late_rows,
       avg(dl_prb_utilization_pct) FILTER (NOT late) AS published_mean,
       avg(dl_prb_utilization_pct) AS restated_mean, max(dl_prb_utilization_pct) AS restated_max
FROM (SELECT *, load_ts > collection_date + INTERVAL 26 HOUR AS late FROM pm_history)
WHERE cell_id IS NOT NULL AND market IS NOT NULL AND collection_timestamp IS NOT NULL
GROUP BY ALL
HAVING late_rows > 0
