SELECT cell_id, enb_id, collection_timestamp::DATE AS collection_date, collection_timestamp, market,
       technology, dl_prb_utilization_pct, ul_prb_utilization_pct, dl_throughput_mbps,
       active_ue_count, rrc_connected_avg, availability_pct,
       coalesce(availability_pct < 95, false) AS is_outage,
       coalesce(dl_prb_utilization_pct > 85, false) AS is_saturated,
       dl_prb_utilization_pct IS NOT NULL AS dq_passed
FROM ({{tower_readings}}) LEFT JOIN topology USING (cell_id)
