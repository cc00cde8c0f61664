SELECT cell_id, window_start, window_end,
       avg(ul_prb_utilization_pct) AS rolling_ul_utilization_pct,
       avg(dl_throughput_mbps) AS rolling_dl_throughput_mbps,
       avg(active_ue_count) AS rolling_active_ue_count
FROM ({{windowed_readings}})
GROUP BY ALL
