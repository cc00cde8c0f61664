WITH readings AS (
    SELECT cell_id, collection_timestamp AS at_time,
           time_bucket(INTERVAL 30 SECOND, arrived_at) AS batch
    FROM ({{timed_readings}})
), seen AS (
    SELECT *, max(at_time) OVER (
        ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING) AS newest
    FROM readings
), judged AS (
    SELECT *, newest - to_minutes(delay_minutes) AS watermark,
           time_bucket(INTERVAL 5 MINUTE, at_time) AS pane
    FROM (SELECT *, unnest([1, 10]) AS delay_minutes FROM seen)
), counted AS (
    SELECT *, len(list_filter([5, 10, 15], lambda m: pane + to_minutes(m) <= watermark)) AS missed
    FROM judged
)
SELECT cell_id, delay_minutes, count(*) AS readings,
       count(*) FILTER (at_time < watermark) AS late_readings,
       sum(missed)::BIGINT AS missed_windows, count(*) FILTER (missed = 3) AS lost_readings
FROM counted
GROUP BY ALL
