-- The calendar after merging the typed rows in `batches`, oldest batch first.
WITH accepted AS (
    SELECT * FROM (SELECT DISTINCT * FROM batches WHERE event_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY feed_date, event_id) = 1
), announced AS (
    SELECT * FROM main.events_calendar
    UNION ALL
    SELECT * EXCLUDE (feed_date) FROM accepted
    WHERE event_id NOT IN (SELECT event_id FROM main.events_calendar)
    QUALIFY feed_date = min(feed_date) OVER (PARTITION BY event_id)
), latest AS (
    SELECT * FROM accepted QUALIFY feed_date = max(feed_date) OVER (PARTITION BY event_id)
)
SELECT event_id, a.venue_id, a.event_name, a.event_category,
       l.expected_attendance, l.event_start_ts, l.event_end_ts, l.surge_multiplier_estimate
FROM announced AS a JOIN latest AS l USING (event_id)
UNION ALL
SELECT * FROM announced ANTI JOIN latest USING (event_id)
