SELECT event_id, time_bucket(INTERVAL 5 MINUTE, collection_timestamp) AS window_start,
       count(*) AS readings, avg(ul_prb_utilization_pct) AS mean_uplink,
       max(ul_prb_utilization_pct) AS peak_uplink, max(active_ue_count) AS peak_devices
FROM (
    SELECT DISTINCT event_id, r.*
    FROM (SELECT *, row_number() OVER () AS row_key FROM ({{timed_readings}})) AS r
    JOIN topology USING (cell_id)
    JOIN events_calendar ON venue_id = special_venue_id
    WHERE collection_timestamp BETWEEN event_start_ts AND event_end_ts
)
GROUP BY ALL
