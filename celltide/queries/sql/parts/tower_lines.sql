-- Each line of the tower payloads that is neither blank nor a header, with its layout.
WITH payloads AS (
    SELECT message_id, arrived_at, regexp_split_to_array(decode(payload), '\r?\n') AS lines
    FROM tower_messages
), numbered AS (
    SELECT message_id, arrived_at,
           CASE WHEN split_part(lines[1], ',', 1) = 'cell_id' THEN string_split(lines[1], ',')
                ELSE {{standard_layout}} END AS names,
           unnest(lines) AS line,
           generate_subscripts(lines, 1) AS line_number
    FROM payloads
)
SELECT *, string_split(line, ',') AS fields
FROM numbered
WHERE line <> '' AND split_part(line, ',', 1) <> 'cell_id'
