SELECT hours.*, busy_throughput_mbps / nullif(max_dl_capacity_mbps, 0) AS capacity_share
FROM (
    SELECT cell_id, collection_timestamp::DATE AS busy_date,
           hour(collection_timestamp)::INT AS busy_hour, avg(dl_prb_utilization_pct) AS busy_load,
           count(*) AS samples, avg(dl_throughput_mbps) AS busy_throughput_mbps
    FROM ({{on_air_rows}}) WHERE dl_prb_utilization_pct IS NOT NULL GROUP BY ALL
) AS hours
LEFT JOIN topology USING (cell_id)
QUALIFY row_number() OVER (PARTITION BY cell_id, busy_date ORDER BY busy_load DESC, busy_hour) = 1
