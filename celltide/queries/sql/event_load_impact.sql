WITH booked AS ({{bookings}}), measured AS (
    SELECT venue_id, collection_timestamp AS at_time, dl_prb_utilization_pct AS load
    FROM ({{venue_rows}})
)
SELECT b.*, during.*, baseline_load, mean_load / nullif(baseline_load, 0) AS observed_surge
FROM booked AS b,
LATERAL (
    SELECT count(load) AS samples, count(*) FILTER (load >= 80) AS saturated_samples,
           avg(load) AS mean_load, max(load) AS peak_load
    FROM measured AS m
    WHERE m.venue_id = b.venue_id AND at_time BETWEEN event_start_ts AND event_end_ts
) AS during,
LATERAL (
    SELECT avg(load) AS baseline_load FROM measured AS m
    WHERE m.venue_id = b.venue_id
      AND at_time + INTERVAL 24 HOUR BETWEEN event_start_ts AND event_end_ts
)
