SELECT event_category, count(*) AS n_events, avg(expected_attendance) AS avg_attendance,
       avg(surge_multiplier_estimate) AS avg_surge
FROM events_calendar
GROUP BY event_category
