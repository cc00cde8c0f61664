-- Mean load per cell and quarter hour.
SELECT cell_id,
       time_bucket(INTERVAL 15 MINUTE, collection_timestamp) AS slot_start,
       avg(dl_prb_utilization_pct) AS slot_load
FROM ({{on_air_rows}})
WHERE dl_prb_utilization_pct IS NOT NULL
GROUP BY ALL
