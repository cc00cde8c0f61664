SELECT event_category,
       floor((epoch_us(collection_timestamp) - epoch_us(event_start_ts)) / 3600e6)::INT
           AS hour_offset,
       count(*) AS pairs, count(DISTINCT event_id) AS event_count,
       avg(dl_prb_utilization_pct) AS mean_load, avg(ul_prb_utilization_pct) AS mean_uplink,
       avg(active_ue_count) AS mean_devices
FROM (SELECT DISTINCT event_id, venue_id, event_category, event_start_ts FROM events_calendar)
JOIN ({{venue_rows}}) USING (venue_id)
WHERE hour_offset BETWEEN -12 AND 11
GROUP BY ALL
