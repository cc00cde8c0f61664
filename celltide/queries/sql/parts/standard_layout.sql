-- The fields of a tower payload that has no header.
['cell_id', 'collection_timestamp', 'technology', 'dl_prb_utilization_pct',
 'ul_prb_utilization_pct', 'dl_throughput_mbps', 'active_ue_count', 'rrc_connected_avg',
 'availability_pct']
