SELECT * EXCLUDE (message_id, arrived_at) FROM ({{json_records}})
