SELECT *, count(*) OVER (PARTITION BY cell_id, collection_timestamp) AS versions
FROM pm_history
WHERE cell_id IS NOT NULL AND collection_timestamp IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY cell_id, collection_timestamp
    ORDER BY load_ts DESC, enb_id DESC, collection_date DESC, market DESC, technology DESC,
             dl_prb_utilization_pct DESC, ul_prb_utilization_pct DESC, dl_throughput_mbps DESC,
             active_ue_count DESC, rrc_connected_avg DESC, availability_pct DESC, is_outage DESC,
             is_saturated DESC, dq_passed DESC)
