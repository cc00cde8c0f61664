-- All features of the rows in `kept`.
WITH lagged AS MATERIALIZED ({{lagged_rows}}),
around AS (
    SELECT links.cell_id, collection_timestamp,
           avg(prb_lag_1) AS neighbor_avg_prb_util_t1,
           max(prb_lag_1) AS neighbor_max_prb_util_t1
    FROM (SELECT DISTINCT * FROM cell_neighbors) AS links
    JOIN lagged ON lagged.cell_id = neighbor_cell_id
    GROUP BY ALL
)
SELECT cell_id, enb_id, collection_date, collection_timestamp, market, technology,
       dl_prb_utilization_pct, ul_prb_utilization_pct, dl_throughput_mbps, active_ue_count,
       rrc_connected_avg, availability_pct, is_outage, is_saturated, dq_passed, load_ts,
       sin(2 * pi() * hour(collection_timestamp) / 24) AS hour_sin,
       cos(2 * pi() * hour(collection_timestamp) / 24) AS hour_cos,
       sin(2 * pi() * (dayofweek(collection_timestamp) + 1) / 7) AS dow_sin,
       cos(2 * pi() * (dayofweek(collection_timestamp) + 1) / 7) AS dow_cos,
       prb_lag_1, prb_lag_4, prb_lag_8, prb_lag_96, prb_lag_672,
       prb_roll_mean_1hr, prb_roll_std_1hr, prb_roll_mean_24hr, prb_roll_std_24hr,
       neighbor_avg_prb_util_t1, neighbor_max_prb_util_t1, hours_to_next_event,
       'HIGH' AS confidence_tier,
       active_event_flag, active_surge_multiplier, active_attendance
FROM lagged
LEFT JOIN around USING (cell_id, collection_timestamp)
JOIN ({{event_states}}) USING (cell_id, collection_timestamp)
