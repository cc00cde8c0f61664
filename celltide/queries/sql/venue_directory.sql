SELECT special_venue_id AS venue_id, count(*) AS cells, count(DISTINCT site_id) AS sites,
       sum(max_dl_capacity_mbps) AS capacity_mbps,
       (SELECT count(DISTINCT event_id) FROM events_calendar AS e
        WHERE e.venue_id = special_venue_id) AS booked_events
FROM topology
WHERE special_venue_id IS NOT NULL
GROUP BY special_venue_id
