WITH kept AS ({{on_air_rows}})
SELECT cell_id, collection_timestamp, market, dl_prb_utilization_pct,
       active_event_flag, active_surge_multiplier, active_attendance
FROM kept JOIN ({{event_states}}) USING (cell_id, collection_timestamp)
