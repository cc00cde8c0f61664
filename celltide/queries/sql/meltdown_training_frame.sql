WITH kept AS ({{on_air_rows}}), motion AS (
    SELECT *, ul_prb_utilization_pct::DOUBLE - prb_lag_1 AS v,
           v - (prb_lag_1::DOUBLE - prb_lag_4) AS a
    FROM ({{lagged_rows}})
)
SELECT cell_id, collection_timestamp, ul_prb_utilization_pct::DOUBLE AS ul_prb_utilization_pct,
       if(abs(v) < 1e-6, 0, v) AS velocity, if(abs(a) < 1e-6, 0, a) AS acceleration,
       active_event_flag, active_surge_multiplier,
       sin(2 * pi() * hour(collection_timestamp) / 24) AS hour_sin,
       cos(2 * pi() * hour(collection_timestamp) / 24) AS hour_cos, 0::DOUBLE AS label
FROM motion JOIN ({{event_states}}) USING (cell_id, collection_timestamp)
WHERE ul_prb_utilization_pct <= 100 AND dl_prb_utilization_pct <= 100 AND a IS NOT NULL
