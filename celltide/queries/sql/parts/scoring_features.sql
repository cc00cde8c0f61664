-- The meltdown features of every live window.
WITH windows AS (
    SELECT cell_id, window_end, avg(ul_prb_utilization_pct) AS uplink,
           avg(dl_prb_utilization_pct) AS load
    FROM ({{windowed_readings}}) GROUP BY ALL
), kept AS (SELECT cell_id, window_end AS collection_timestamp FROM windows)
SELECT w.cell_id, w.window_end, w.uplink,
       w.uplink - recent.load AS velocity,
       velocity - (recent.load - older.load) AS acceleration,
       active_event_flag, active_surge_multiplier
FROM windows AS w
LEFT JOIN windows AS recent
    ON recent.cell_id = w.cell_id AND recent.window_end = w.window_end - INTERVAL 15 MINUTE
LEFT JOIN windows AS older
    ON older.cell_id = w.cell_id AND older.window_end = w.window_end - INTERVAL 60 MINUTE
JOIN ({{event_states}}) AS e ON e.cell_id = w.cell_id AND e.collection_timestamp = w.window_end
