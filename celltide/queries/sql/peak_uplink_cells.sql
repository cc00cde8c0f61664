SELECT cell_id,
       row_number() OVER (ORDER BY max(ul_prb_utilization_pct) DESC NULLS LAST, cell_id)::INT
           AS peak_rank,
       max(ul_prb_utilization_pct) AS max_uplink_util,
       max(dl_prb_utilization_pct) AS max_downlink_util, count(*) AS records_per_tower
FROM ({{on_air_rows}})
GROUP BY cell_id
QUALIFY peak_rank <= 10
