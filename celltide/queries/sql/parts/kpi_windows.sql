-- Five-minute KPIs of the rows in `measured`.
SELECT cell_id, market, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       avg(dl_prb_utilization_pct)::FLOAT AS dl_prb_util_mean,
       max(dl_prb_utilization_pct) AS dl_prb_util_max,
       list_sort(list(dl_prb_utilization_pct))[(95 * count(dl_prb_utilization_pct) + 99) // 100]
           AS dl_prb_util_p95,
       max(active_ue_count) AS active_ue_count_max,
       avg(dl_throughput_mbps)::FLOAT AS dl_throughput_mean
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, collection_timestamp) AS window_start FROM measured)
WHERE cell_id IS NOT NULL AND market IS NOT NULL AND window_start IS NOT NULL
GROUP BY cell_id, market, window_start
