SELECT node_id, time::DATE AS probe_date, min(node_type) AS node_type, min(region) AS region,
       count(*) AS probes, count(DISTINCT time_bucket(INTERVAL 15 MINUTE, time)) AS reported_slots,
       avg(s1u_throughput_gbps) AS mean_throughput_gbps,
       max(s1u_throughput_gbps) AS peak_throughput_gbps,
       avg(pgw_upf_cpu_utilization_pct) AS mean_cpu_pct,
       max(pgw_upf_cpu_utilization_pct) AS peak_cpu_pct,
       max(active_bearers) AS peak_bearers, max(pgw_upf_session_count) AS peak_sessions,
       max(gtp_tunnel_count) AS peak_tunnels,
       avg(dl_packet_drop_rate) AS mean_dl_drop_rate, max(dl_packet_drop_rate) AS peak_dl_drop_rate,
       avg(ul_packet_drop_rate) AS mean_ul_drop_rate, max(ul_packet_drop_rate) AS peak_ul_drop_rate,
       avg(average_latency_ms) AS mean_latency_ms,
       list_sort(list(average_latency_ms))[(95 * count(average_latency_ms) + 99) // 100]
           AS p95_latency_ms
FROM (SELECT *, ({{typed_token}}).time AS time
      FROM (SELECT *, collection_timestamp AS token FROM core_probes))
GROUP BY node_id, probe_date
