WITH curated AS MATERIALIZED (SELECT *, TIMESTAMP '2000-01-01' AS load_ts FROM ({{curate_counters}})),
kept AS (SELECT * FROM curated WHERE NOT is_outage AND collection_timestamp IS NOT NULL),
features AS (
    SELECT cell_id, collection_date, count(*) AS feature_rows,
           count(*) FILTER (active_event_flag = 1) AS event_rows,
           avg(prb_lag_1) AS mean_lag_1, avg(prb_roll_mean_24hr) AS mean_roll_24hr,
           avg(neighbor_avg_prb_util_t1) AS mean_neighbor_load
    FROM ({{feature_rows}}) GROUP BY ALL
)
SELECT cell_id, collection_date, curated_rows, coalesce(feature_rows, 0) AS feature_rows,
       coalesce(event_rows, 0) AS event_rows, mean_lag_1, mean_roll_24hr, mean_neighbor_load
FROM (SELECT cell_id, collection_date, count(*) AS curated_rows FROM curated GROUP BY ALL)
LEFT JOIN features USING (cell_id, collection_date)
