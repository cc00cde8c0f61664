SELECT * FROM ({{live_windows}})
WHERE window_end <= (SELECT max(collection_timestamp) - INTERVAL 1 MINUTE FROM ({{timed_readings}}))
