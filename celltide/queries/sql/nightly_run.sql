WITH events_calendar AS MATERIALIZED ({{events_daily_upsert}}),
features AS (
    SELECT cell_id, count(*) AS feature_rows, count(*) FILTER (active_event_flag = 1) AS event_rows,
           sum(active_attendance)::BIGINT AS attendance_total,
           avg(nullif(hours_to_next_event, -1)) AS mean_hours_to_next_event,
           avg(neighbor_avg_prb_util_t1) AS mean_neighbor_load
    FROM ({{feature_store_daily_increment}}) GROUP BY ALL
), kpis AS (
    SELECT cell_id, count(*) AS kpi_windows, max(dl_prb_util_max) AS peak_load
    FROM ({{daily_kpi_windows}}) GROUP BY ALL
)
SELECT cell_id, coalesce(feature_rows, 0) AS feature_rows, coalesce(event_rows, 0) AS event_rows,
       coalesce(attendance_total, 0) AS attendance_total, mean_hours_to_next_event,
       mean_neighbor_load, coalesce(kpi_windows, 0) AS kpi_windows, peak_load
FROM features FULL JOIN kpis USING (cell_id)
