-- The typed readings of the tower payloads.
SELECT arrived_at,
       f[1].text AS cell_id,
       f[list_position(names, 'collection_timestamp')].time AS collection_timestamp,
       f[list_position(names, 'technology')].text AS technology,
       f[list_position(names, 'dl_prb_utilization_pct')].number::FLOAT AS dl_prb_utilization_pct,
       f[list_position(names, 'ul_prb_utilization_pct')].number::FLOAT AS ul_prb_utilization_pct,
       f[list_position(names, 'dl_throughput_mbps')].number::FLOAT AS dl_throughput_mbps,
       f[list_position(names, 'active_ue_count')].whole AS active_ue_count,
       f[list_position(names, 'rrc_connected_avg')].number::FLOAT AS rrc_connected_avg,
       f[list_position(names, 'availability_pct')].number::FLOAT AS availability_pct
FROM (SELECT *, list_transform(fields, lambda token: {{typed_token}}) AS f FROM ({{tower_lines}}))
WHERE len(fields) = len(names) AND fields[1] <> ''
