-- Per distinct cell and time of `kept`: the events under way at its venue, and the next one.
SELECT m.cell_id, m.collection_timestamp,
       (count(*) FILTER (active) > 0)::INT AS active_event_flag,
       coalesce(max(surge_multiplier_estimate) FILTER (active), 1)::DOUBLE
           AS active_surge_multiplier,
       coalesce(sum(expected_attendance) FILTER (active), 0)::BIGINT AS active_attendance,
       coalesce(min(seconds_ahead) FILTER (seconds_ahead > 0) / 3600, -1) AS hours_to_next_event
FROM (
    SELECT k.*, e.*,
           k.collection_timestamp BETWEEN event_start_ts AND event_end_ts AS active,
           floor(epoch(event_start_ts)) - floor(epoch(k.collection_timestamp)) AS seconds_ahead
    FROM (SELECT DISTINCT cell_id, collection_timestamp FROM kept) AS k
    LEFT JOIN topology USING (cell_id)
    LEFT JOIN (SELECT DISTINCT * FROM events_calendar) AS e ON venue_id = special_venue_id
) AS m
GROUP BY ALL
