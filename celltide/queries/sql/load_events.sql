WITH objects AS (
    SELECT unnest(json_extract(CASE WHEN json_valid(file_text) THEN file_text END, '$[*]')) AS event
    FROM reference_files WHERE file_path LIKE 'events/%'
), fields AS (
    SELECT event,
           list_transform(
               json_extract_string(event, ['expected_attendance', 'event_start_ts', 'event_end_ts',
                                           'surge_multiplier_estimate']),
               lambda token: {{typed_token}}) AS typed
    FROM objects
)
SELECT event ->> 'event_id' AS event_id, event ->> 'venue_id' AS venue_id,
       event ->> 'event_name' AS event_name, event ->> 'event_category' AS event_category,
       typed[1].whole AS expected_attendance, typed[2].time AS event_start_ts,
       typed[3].time AS event_end_ts, typed[4].number::FLOAT AS surge_multiplier_estimate
FROM fields
