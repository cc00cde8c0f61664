SELECT event_id, venue_id, event_start_ts, event_end_ts,
       max(surge_multiplier_estimate) AS estimated_surge
FROM events_calendar
WHERE venue_id IS NOT NULL AND event_start_ts <= event_end_ts
GROUP BY ALL
