SELECT 'pm_messages' AS source_name, message_id, 0 AS line_number,
       CASE WHEN text <> '' THEN 'not_json_object' ELSE 'empty' END AS reason,
       nullif(text, '') AS raw_text
FROM ({{json_payloads}}) WHERE record IS NULL
UNION ALL
SELECT 'tower_messages', message_id, 0, 'empty', NULL
FROM tower_messages WHERE coalesce(octet_length(payload), 0) = 0
UNION ALL
SELECT 'tower_messages', message_id, line_number::INT,
       CASE WHEN len(fields) <> len(names) THEN 'field_count' ELSE 'no_cell_id' END, line
FROM ({{tower_lines}}) WHERE len(fields) <> len(names) OR fields[1] = ''
