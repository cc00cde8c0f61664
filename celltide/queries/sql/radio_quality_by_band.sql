SELECT market, carrier_band, dl_prb_utilization_pct >= 80 AS is_saturated, count(*) AS records,
       avg(volte_sessions_active) AS mean_volte_sessions,
       avg(handover_success_rate) AS mean_handover_success,
       avg(cqi_mean) AS mean_cqi, avg(sinr_mean_db) AS mean_sinr_db
FROM ({{counter_records}}) JOIN topology USING (cell_id)
WHERE availability_pct = 100 AND dl_prb_utilization_pct BETWEEN 0 AND 100
GROUP BY ALL
