SELECT cell_id, r.enb_id, collection_timestamp::DATE AS collection_date, collection_timestamp,
       market, carrier_technology AS technology, dl_prb_utilization_pct, ul_prb_utilization_pct,
       dl_throughput_mbps, active_ue_count, rrc_connected_avg, availability_pct,
       availability_pct < 100 AS is_outage, dl_prb_utilization_pct >= 80 AS is_saturated,
       true AS dq_passed
FROM ({{counter_records}}) AS r LEFT JOIN topology USING (cell_id)
WHERE outcome = 'clean'
