SELECT event_id, venue_id, event_name, event_start_ts, event_end_ts,
       (SELECT count(*) FROM topology WHERE special_venue_id = venue_id) AS serving_cells
FROM events_calendar
WHERE TIMESTAMP '2025-11-04 19:30' BETWEEN event_start_ts AND event_end_ts
