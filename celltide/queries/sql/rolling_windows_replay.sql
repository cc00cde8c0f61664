SELECT cell_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
       avg(ul_prb_utilization_pct) AS rolling_ul_utilization_pct,
       avg(dl_throughput_mbps) AS rolling_dl_throughput_mbps,
       avg(active_ue_count) AS rolling_active_ue_count, count(*) AS readings
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, collection_timestamp)
                - to_minutes(unnest([0, 5, 10])) AS window_start
      FROM pm_history WHERE cell_id IS NOT NULL AND collection_timestamp IS NOT NULL)
GROUP BY cell_id, window_start
