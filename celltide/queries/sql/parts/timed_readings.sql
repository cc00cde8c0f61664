SELECT * FROM ({{tower_readings}}) WHERE collection_timestamp IS NOT NULL
