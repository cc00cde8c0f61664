WITH kept AS ({{on_air_rows}})
SELECT * EXCLUDE (active_event_flag, active_surge_multiplier, active_attendance)
FROM ({{feature_rows}})
