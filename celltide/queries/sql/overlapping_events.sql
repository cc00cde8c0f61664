WITH booked AS ({{bookings}})
SELECT venue_id,
       a.event_id AS event_id_a, a.event_start_ts AS start_a, a.event_end_ts AS end_a,
       b.event_id AS event_id_b, b.event_start_ts AS start_b, b.event_end_ts AS end_b,
       greatest(start_a, start_b) AS overlap_start, least(end_a, end_b) AS overlap_end
FROM booked AS a JOIN booked AS b USING (venue_id)
WHERE a.event_id < b.event_id AND overlap_start <= overlap_end
