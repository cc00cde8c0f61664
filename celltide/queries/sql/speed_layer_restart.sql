WITH delivered AS (
    SELECT *, arrived_at < '2025-11-04 19:00' AS is_first FROM ({{windowed_readings}})
), judged AS (
    SELECT *,
           is_first OR coalesce(window_end > max(collection_timestamp) FILTER (is_first) OVER ()
                                             - INTERVAL 1 MINUTE, true) AS counted
    FROM delivered
    QUALIFY window_end <= max(collection_timestamp) OVER () - INTERVAL 1 MINUTE
)
SELECT cell_id, window_start, window_end,
       avg(ul_prb_utilization_pct) FILTER (counted) AS rolling_ul_utilization_pct,
       avg(dl_throughput_mbps) FILTER (counted) AS rolling_dl_throughput_mbps,
       avg(active_ue_count) FILTER (counted) AS rolling_active_ue_count,
       count(*) FILTER (counted) AS counted_readings, count(*) AS archived_readings
FROM judged
GROUP BY ALL
HAVING counted_readings > 0
