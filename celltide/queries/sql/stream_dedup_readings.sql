SELECT DISTINCT * EXCLUDE (arrived_at) FROM ({{timed_readings}})
